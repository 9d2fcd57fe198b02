"""Ranked search, importance resampling and source mixing against brute force."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ladle.llm import importance_sampling, lexical_search, source_mixing
from tests.llm.rows import SCHEMA, documents, empty, odd_documents, prose

FOLD = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SPACED = re.compile(r"[^\x20\x09-\x0D]+")
ITEMS = "item_id long, text string"


def corpus(spark, name: str):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", f"{name}.parquet"))


def terms(text: str | None) -> list[str]:
    return TERM.findall((text or "").translate(FOLD))


def ranked(docs, items, top: int) -> set[tuple]:
    """Every document scored for every item, one at a time."""
    held = [(d.doc_id, Counter(terms(d.text))) for d in docs]
    sizes = [sum(c.values()) for _, c in held]
    n, total = sum(s > 0 for s in sizes), sum(sizes)
    df = Counter(t for _, c in held for t in c)
    out = set()
    for item_id, text in {(i.item_id, i.text) for i in items}:
        scored = []
        for (doc_id, counts), size in zip(held, sizes):
            m, score = 75 + 25 * size * n // max(total, 1), 0
            for t, repeats in Counter(terms(text)).items():
                if counts[t]:
                    w = math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
                    score += repeats * w * (10 ** 9 * counts[t] // (1000 * counts[t] + 12 * m))
            if score:
                scored.append((-score, doc_id is None, doc_id))
        scored.sort(key=lambda s: s if s[2] is not None else s[:2])
        out |= {(item_id, i + 1, s[2], -s[0]) for i, s in enumerate(scored[:top])}
    return out


def found(made) -> set[tuple]:
    rows = [(r.item_id, r["rank"], r.doc_id, r.score) for r in made.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("top", [3, 20])
def test_search_of_corpus_equals_brute_force(spark, top):
    docs, items = corpus(spark, "documents"), corpus(spark, "benchmark")
    made = lexical_search.search(lexical_search.build_index(docs.repartition(3)), items, top, block_queries=7)
    assert found(made) == ranked(docs.collect(), items.collect(), top)


def test_search_skips_nothing_that_ranks(spark, monkeypatch):
    """Many small segments, common and rare terms, and copies that tie across segments."""
    monkeypatch.setattr(lexical_search, "SEGMENT_BYTES", 1 << 12)
    dice = random.Random(5)
    common, rare = [f"c{i}" for i in range(6)], [f"r{i}" for i in range(200)]
    texts = [" ".join(dice.choices(common, k=dice.randint(1, 30)) + dice.choices(rare, k=dice.randint(0, 4)))
             for _ in range(900)]
    texts += texts[:100]
    items = [(i, " ".join(dice.choices(common, k=3) + dice.choices(rare, k=i % 4))) for i in range(30)]
    docs, queries = documents(spark, texts), spark.createDataFrame(items, ITEMS)
    index = lexical_search.build_index(docs.repartition(2))
    assert index.count() > 5
    assert found(lexical_search.search(index, queries, 10)) == ranked(docs.collect(), queries.collect(), 10)


def test_index_is_read_a_segment_at_a_time(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "SEGMENT_BYTES", 1 << 12)
    index = lexical_search.build_index(documents(spark, [prose(i, 60) for i in range(100)]).coalesce(1))
    stored = [pq.ParquetFile(name.removeprefix("file://")).metadata for name in index.inputFiles()]
    assert sum(f.num_rows for f in stored) > 5
    assert all(f.num_row_groups == f.num_rows for f in stored)


def test_search_of_odd_rows(spark):
    docs = odd_documents(spark)
    queries = spark.createDataFrame([(1, "one two same"), (1, "one two same"), (1, "key"), (2, None), (None, "no text é́"),
                                     (3, "..."), (4, "w" * 9000)], ITEMS)
    made = lexical_search.search(lexical_search.build_index(docs), queries)
    rows = [(r.item_id, r["rank"], r.doc_id, r.score) for r in made.collect()]
    assert set(rows) == ranked(docs.collect(), queries.collect(), 20)
    assert lexical_search.search(lexical_search.build_index(empty(spark)), queries).count() == 0
    assert lexical_search.search(lexical_search.build_index(docs), queries.limit(0)).count() == 0


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(FOLD))


def features(text: str | None) -> Counter:
    words = plain_words(text)
    return Counter(zlib.crc32(" ".join(words[i:i + n]).encode()) % 10_000
                   for n in (1, 2, 3) for i in range(len(words) - n + 1))


def drawn(docs, target, percent: int = 5) -> list[tuple]:
    corpus, wanted = Counter(), Counter()
    for d in docs:
        corpus += features(d.text)
    for t in target:
        wanted += features(t.text)
    s, t = sum(corpus.values()), sum(wanted.values())
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * (s + 10_000) / ((corpus[b] + 1) * (t + 10_000))))
            for b in corpus}
    rows = []
    for d in docs:
        own = features(d.text)
        h = int(hashlib.sha256(f"42:{'' if d.doc_id is None else d.doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(n * gain[b] for b, n in own.items())
        rows.append([d.doc_id, sum(own.values()), weight,
                     weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), None, len(plain_words(d.text))])
    able = sorted((r for r in rows if r[5] >= 20), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    for i, r in enumerate(able[:percent * len(able) // 100]):
        r[4] = i + 1
    return sorted((tuple(r[:5]) for r in rows), key=repr)


def resampled(made) -> list[tuple]:
    return sorted(((r.doc_id, r.n_features, r.weight, r.score, r["rank"]) for r in made.collect()), key=repr)


def test_resampling_equals_brute_force(spark):
    docs, items = corpus(spark, "documents"), corpus(spark, "benchmark")
    assert resampled(importance_sampling.resample(docs.repartition(3), items)) == drawn(docs.collect(), items.collect())


def test_resampling_of_odd_rows_and_long_texts(spark, monkeypatch):
    docs = odd_documents(spark)
    items = spark.createDataFrame([(1, "No break here"), (2, None), (3, "")], ITEMS)
    expected = drawn(docs.collect(), items.collect(), 50)
    assert resampled(importance_sampling.resample(docs, items, percent=50)) == expected
    text = prose(3, 400) + " ..  " + prose(4, 30) + "éA-b"
    whole = importance_sampling.run_buckets(text.encode(), 10_000)
    monkeypatch.setattr(importance_sampling, "PIECE", 50)
    cut = importance_sampling.run_buckets(text.encode(), 10_000)
    assert whole[0] == cut[0] == len(plain_words(text))
    assert sorted(whole[1]) == sorted(cut[1]) == sorted(features(text).elements())
    made = importance_sampling.resample(empty(spark), items)
    assert made.columns == ["doc_id", "n_words", "n_features", "weight", "score", "rank"] and made.count() == 0
    assert importance_sampling.resample(docs, items.limit(0)).count() == docs.count()


def targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Shares by weight, limited to three times a source's size, the excess shared again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: 1 + i % 3 for i, s in enumerate(names)}
    total, out, left = sum(sizes.values()), {}, set(names)
    while left:
        share = (total - sum(out.values())) / sum(weight[s] for s in left)
        over = {s for s in left if share * weight[s] >= 3 * sizes[s]}
        out |= {s: 3.0 * sizes[s] for s in over} or {s: share * weight[s] for s in left}
        left -= over or left
    return out


def mixed_documents(spark):
    """Sources from a few words to half of all, one of them NULL, with a text longer than many blocks."""
    dice, rows = random.Random(2), []
    for i in range(600):
        source = dice.choice(["big"] * 8 + ["a", "b", "é", "tiny", None])
        rows.append((i, prose(i, 3 if source == "tiny" else dice.randint(0, 120)), "en", source, 0))
    rows += [(600, prose(9, 5000), "en", "a", 0), (601, None, "en", "b", 0), (602, " \n ", "en", "void", 0)]
    return spark.createDataFrame(rows, SCHEMA)


def test_mix_meets_targets_and_holds_real_words(spark):
    docs = mixed_documents(spark)
    measured, mix = source_mixing.mix_sources(docs, block_words=16, shard_blocks=500)
    texts = {r.doc_id: SPACED.findall(r.text or "") for r in docs.collect()}
    rows = source_mixing.words_taken(measured, mix).collect()
    sizes, taken = Counter(), Counter()
    for r in rows:
        assert r.size == len(texts[r.doc_id]) and r.taken <= 3 * r.size
        sizes[r.source] += r.size
        taken[r.source] += r.taken
    expected = targets(sizes)
    for r in rows:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(expected[r.source])
    for source, target in expected.items():
        assert taken[source] == pytest.approx(target, rel=0.05, abs=40)
    # Every shard's slots are gapless, and the pieces in a slot follow each other.
    slots = defaultdict(list)
    for p in mix.collect():
        assert 0 <= p.first_word and p.first_word + p.n_words <= len(texts[p.doc_id])
        slots[p.shard, p.place].append((p["at"], p.n_words))
    for shard in {s for s, _ in slots}:
        places = [p for s, p in slots if s == shard]
        assert sorted(places) == list(range(len(places)))
    for pieces in slots.values():
        pieces.sort()
        assert [a for a, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
    again = source_mixing.mix_sources(docs.repartition(5), block_words=16, shard_blocks=500)[1]
    columns = ["shard", "place", "at", "doc_id", "first_word", "n_words"]
    assert sorted(again.select(columns).collect()) == sorted(mix.select(columns).collect())


def test_permutations_are_one_to_one(spark):
    for n in (1, 2, 7, 1000):
        places = [r[0] for r in spark.range(n).select(
            source_mixing.permuted(F.col("id"), F.lit(n).cast("long"), F.lit(5))).collect()]
        assert sorted(places) == list(range(n))
        assert n < 1000 or places != sorted(places)


def test_mix_of_given_weights_and_odd_rows(spark):
    weights = spark.createDataFrame([("a", 3), ("b", 1)], "source string, weight long")
    docs = documents(spark, [prose(i, 100) for i in range(40)], source="a").union(
        documents(spark, [prose(i, 100) for i in range(50, 90)], 50, source="b"))
    rows = source_mixing.words_taken(*source_mixing.mix_sources(docs, weights, block_words=20)).groupBy("source").agg(
        F.sum("taken").alias("taken")).collect()
    assert {r.source: r.taken for r in rows} == pytest.approx({"a": 6000, "b": 2000}, abs=60)
    odd = odd_documents(spark)
    rows = source_mixing.words_taken(*source_mixing.mix_sources(odd)).collect()
    assert sorted(r.size for r in rows) == sorted(len(SPACED.findall(r.text or "")) for r in odd.collect())
    assert source_mixing.words_taken(*source_mixing.mix_sources(empty(spark))).count() == 0
