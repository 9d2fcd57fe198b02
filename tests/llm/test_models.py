"""Benchmark copies against planted cases, the classifier by held-out accuracy, and the whole pipeline."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa

import corpus_pipeline
from ladle.llm import decontamination, quality_classifier
from tests.llm.rows import documents, empty, odd_documents, prose


def plain_alignment(item: list[int], text: list[int]) -> float:
    """Smith-Waterman, cell by cell."""
    above, best = [0.0] * (len(text) + 1), 0.0
    for a in item:
        row = [0.0]
        for j, b in enumerate(text):
            row.append(max(0.0, above[j] + (2 if a == b else -1), above[j + 1] - 1, row[j] - 1))
        above, best = row, max(best, *row)
    return best / (2 * len(item))


def test_alignment_equals_plain_smith_waterman():
    dice = random.Random(1)
    items = [[dice.randrange(5, 9) for _ in range(dice.randint(1, 12))] for _ in range(60)]
    texts = [[dice.randrange(5, 9) for _ in range(dice.randint(1, 20))] for _ in range(60)]
    scores, _ = decontamination.align([np.array(i, np.uint64) for i in items], [np.array(t, np.uint64) for t in texts])
    assert np.allclose(scores, [plain_alignment(i, t) for i, t in zip(items, texts)])


def test_exact_and_edited_copies_are_found(spark):
    items = [prose(i, 40) for i in range(6)]
    bench = spark.createDataFrame([*enumerate(items), (6, None), (7, ""), (8, "two words")], "item_id long, text string")
    words = items[1].split(" ")
    changed = " ".join("new" if i % 7 == 3 else (w.upper() if w.isascii() else w) for i, w in enumerate(words) if i % 11 != 5)
    texts = [prose(50, 300), prose(51, 90) + " " + items[0] + " " + prose(52, 80), changed, items[2] + " " + items[3],
             prose(53, 10) + " Two, words! " + prose(54, 10), items[4][:60]]
    found = decontamination.match_items(documents(spark, texts), bench, block_items=4)
    made = {(r.doc.doc_id, m.item_id): m.score for r in found.collect() for m in r.matches}
    assert made.keys() == {(1, 0), (2, 1), (3, 2), (3, 3)}
    assert made[1, 0] == 1.0 and 0.5 < made[2, 1] < 0.9
    assert [r.doc_id for r in decontamination.drop_contaminated(documents(spark, texts), bench).collect()] == [0, 4, 5]
    docs = odd_documents(spark)
    assert decontamination.drop_contaminated(docs, bench).count() == docs.count()
    assert decontamination.drop_contaminated(empty(spark), bench).count() == 0
    assert decontamination.drop_contaminated(docs, bench.where("false")).count() == docs.count()


def test_edited_copy_is_found_beside_an_exact_one(spark):
    item = prose(70, 36)
    bench = spark.createDataFrame([(0, item)], "item_id long, text string")
    edited = [" ".join(f"new{i}" if i % every == every - 1 else w for i, w in enumerate(item.split(" ")))
              for every in (6, 5, 4)]
    for copies in ([item, *edited], edited, [item, edited[2]]):
        found = decontamination.match_items(documents(spark, [*copies, prose(71, 50)]), bench)
        assert {r.doc.doc_id for r in found.collect() if r.matches} == set(range(len(copies)))


def test_matches_equal_plain_search_for_any_block_size(spark):
    """Every document against every item by plain alignment, where they share three words in a row."""
    dice = random.Random(3)
    items = [prose(100 + i, dice.randint(3, 30)) for i in range(12)]
    texts = []
    for i in range(40):
        words = items[dice.randrange(12)].split(" ")
        edited = [dice.choice(words) if dice.random() < 0.03 * (i % 8) else w for w in words if dice.random() > 0.02 * (i % 5)]
        texts.append(" ".join([prose(200 + i, dice.randint(1, 60)), *edited, prose(300 + i, dice.randint(1, 60))]))
    threes = lambda words: {tuple(words[i:i + 3]) for i in range(len(words) - 2)}
    split = lambda text: "".join(c if c.isalnum() or ord(c) > 127 else " " for c in text.lower()).split()
    expected = {}
    for d, text in enumerate(map(split, texts)):
        for i, item in enumerate(map(split, items)):
            if threes(item) & threes(text) and (score := plain_alignment(item, text)) >= 0.5:
                expected[d, i] = round(score, 5)
    bench = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    for block_items in (5, 1000):
        rows = decontamination.match_items(documents(spark, texts), bench, block_items=block_items).collect()
        assert {(r.doc.doc_id, m.item_id): round(m.score, 5) for r in rows for m in r.matches} == expected
    assert len(expected) > 25


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, labels = (spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("documents", "labels"))
    model = quality_classifier.fit_neighbours(docs, labels)
    rows = quality_classifier.score_documents(docs, model).where("held_out").join(labels, "doc_id").collect()
    right = [r.predicted == r.quality for r in rows]
    assert len(right) > 50 and sum(right) / len(right) > 0.93


def test_classifier_on_odd_rows(spark):
    docs = odd_documents(spark)
    labels = spark.createDataFrame([(i, i % 2) for i in range(12)] + [(1, None), (None, 1)], "doc_id long, quality int")
    for known in (labels, labels.where("false")):
        model = quality_classifier.fit_neighbours(docs, known)
        rows = quality_classifier.score_documents(docs, model).collect()
        assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
    assert quality_classifier.score_documents(empty(spark), None).count() == 0


def test_trigram_blocks_do_not_depend_on_size(monkeypatch):
    texts = pa.array([prose(1, 300), None, "ab", "", "é" * 50, prose(2, 40)])
    whole = np.concatenate([*quality_classifier.trigram_blocks(texts)])
    monkeypatch.setattr(quality_classifier, "BLOCK_BYTES", 100)
    assert np.array_equal(whole, np.concatenate([*quality_classifier.trigram_blocks(texts)]))
    assert whole.sum(axis=1)[1:4].tolist() == [0, 0, 0]


def test_pipeline(spark, tmp_path):
    item = prose(1, 40)
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    texts = [prose(i, 200) for i in range(10, 20)]
    texts += [texts[0], prose(30, 100) + " " + item, "too short"]
    docs = documents(spark, texts).union(documents(spark, [None, None], 50, None, None))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns
        assert stage(spark, docs.where("false"), str(tmp_path)).count() == 0
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in rows} == set(range(10))
