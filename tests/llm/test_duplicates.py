"""Near duplicates, repeated passages and connected components against brute force."""

from __future__ import annotations

import os
import random
import re

import pytest

from ladle.llm import ngram_join, span_dedup
from ladle.llm.components import components
from tests.llm.rows import documents, empty, odd_documents, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")
FOLD = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def shingles(text: str | None) -> frozenset:
    words = WORD.findall((text or "").translate(FOLD))
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def brute_components(sets: list[frozenset]) -> list[int]:
    """Smallest index reachable over links of Jaccard 0.8 or more."""
    parent = list(range(len(sets)))

    def root(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and min(len(a), len(b)) * 100 >= 80 * max(len(a), len(b)):
                both = len(a & b)
                if 100 * both >= 80 * (len(a) + len(b) - both):
                    low, high = sorted((root(i), root(j)))
                    parent[high] = low
    return [root(i) for i in range(len(sets))]


def edited(text: str, seed: int, edits: int) -> str:
    dice, words = random.Random(seed), text.split(" ")
    for _ in range(edits):
        words[dice.randrange(len(words))] = f"edit{seed}x{dice.randrange(10**6)}"
    return " ".join(words)


def family_texts() -> list[str]:
    """Copies with few to many edits, chains of edits, a passage in many texts, and texts of one prefix."""
    texts = []
    for f in range(6):
        base = prose(f, 120)
        texts += [edited(base, 100 * f + i, i % 7) for i in range(20)]
        step = base
        for i in range(8):
            step = edited(step, 5000 + 100 * f + i, 2)
            texts.append(step)
    common = prose(77, 60)
    texts += [common + " " + prose(200 + i, 4 + i % 30) for i in range(40)]
    texts += [prose(300, 12)] * 5 + [prose(i, 3) for i in range(400, 410)]
    random.Random(3).shuffle(texts)
    return texts


@pytest.mark.parametrize("most_frequent", [0, 1000])
def test_groups_equal_brute_force(spark, most_frequent):
    texts = family_texts()
    made = ngram_join.near_duplicates(documents(spark, texts), most_frequent=most_frequent or 1).collect()
    sets = [shingles(t) for t in texts]
    expected = brute_components(sets)
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in made) == [
        (i, len(s), c) for i, (s, c) in enumerate(zip(sets, expected))]


def test_groups_of_corpus_equal_brute_force(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    rows = docs.orderBy("doc_id").collect()
    expected = brute_components([shingles(r.text) for r in rows])
    made = {r.doc_id: r.component_id for r in ngram_join.near_duplicates(docs).collect()}
    assert made == {r.doc_id: rows[c].doc_id for r, c in zip(rows, expected)}


def test_near_duplicates_of_odd_rows(spark):
    docs = odd_documents(spark)
    rows = ngram_join.near_duplicates(docs).collect()
    assert len(rows) == docs.count()
    kept = ngram_join.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    texts = [r.text for r in kept.collect()]
    assert {t for t in texts if shingles(t)} == {r.text for r in docs.collect() if shingles(r.text)}
    assert ngram_join.keep_one_of_each(empty(spark)).count() == 0


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(0, 60)]
    star = [(100, i) for i in range(101, 160)] + [(200, 201), (201, 200), (300, 300)]
    made = {r.node: r.component for r in components(spark.createDataFrame(chain + star, "a long, b long")).collect()}
    assert made == {**{i: 0 for i in range(61)}, **{i: 100 for i in range(100, 160)}, 200: 200, 201: 200}


def test_shared_passage_stays_once(spark):
    passage = " ".join(f"{prose(900 + i, 12).replace('.', '')}." for i in range(5))
    own = [f"{prose(i, 30).replace('.', '')}." for i in range(6)]
    texts = [f"{own[i]}{gap}{passage}{gap}{own[i + 3]}" for i, gap in enumerate((" ", "\n", " "))]
    made = {r.doc.doc_id: r for r in span_dedup.remove_repeated_passages(documents(spark, texts)).collect()}
    assert made[0].text == texts[0] and made[0].n_removed == 0
    for i in (1, 2):
        assert made[i].text.split() == f"{own[i]} {own[i + 3]}".split()
        assert (made[i].n_removed, made[i].copied_from) == (5, [0])


def test_repeat_inside_one_text_and_short_runs(spark):
    twice = "The quick brown fox ran over the hill. It then slept in the sun. "
    docs = documents(spark, [twice + prose(1, 30) + ". " + twice, "Yes. No. Fine.", "Yes. No. Sure."])
    made = {r.doc.doc_id: r.text for r in span_dedup.remove_repeated_passages(docs).collect()}
    assert made[0].count("quick brown") == 1
    assert (made[1], made[2]) == ("Yes. No. Fine.", "Yes. No. Sure.")


def cut_by_brute_force(texts: list[str], length: int) -> list[list[str]]:
    """The words left when all windows seen at an earlier place go."""
    first, left = {}, []
    for i, words in enumerate(t.split() for t in texts):
        gone = set()
        for p in range(len(words) - length + 1):
            doc, place = first.setdefault(tuple(words[p:p + length]), (i, p))
            if doc != i or p >= place + length:
                gone |= set(range(p, p + length))
        left.append([w for p, w in enumerate(words) if p not in gone])
    return left


def test_passages_are_cut_to_their_edges_wherever_they_begin(spark):
    plain = [prose(i, 60).replace(".", "") for i in range(20)]
    long_sentence, short_lines = plain[0], "\n".join(" ".join(plain[1].split()[i:i + 5]) + "." for i in range(0, 50, 5))
    inside = prose(50, 53)
    texts = [f"{plain[2 + 2 * i]} {part} {plain[3 + 2 * i]}"
             for i, part in enumerate([long_sentence, long_sentence, short_lines, short_lines, inside, inside])]
    texts += ["a b c " * 30, plain[15] + " a b c a b c", " ".join(["same"] * 30)]
    texts += [" ".join(prose(60, 200).split()[i:i + 11 + i % 4]) + " " + plain[16 + i % 3] for i in range(0, 60, 7)]
    made = {r.doc.doc_id: r for r in span_dedup.remove_repeated_passages(documents(spark, texts)).collect()}
    assert [made[i].text.split() for i in range(len(texts))] == cut_by_brute_force(texts, 12)
    for i in (1, 3, 5):
        assert made[i].text.split() == f"{plain[2 + 2 * i]} {plain[3 + 2 * i]}".split()
        assert made[i].n_removed and made[i].copied_from == [i - 1]


def test_long_passages_are_cut_from_the_middle_of_sentences(spark):
    """Excerpts of 40 words and more begin and end anywhere, in texts with many, some or no sentence ends."""
    dice, texts = random.Random(11), []
    shared = [prose(700 + i, 200).replace(".", "" if i % 3 else ".") for i in range(12)]
    for i in range(60):
        words, own = shared[i % 12].split(), prose(800 + i, 90).replace(".", "" if i % 2 else ".").split()
        size, at = dice.randint(40, 120) if i >= 12 else len(words), dice.randint(0, 90)
        begin = dice.randint(0, len(words) - size)
        texts.append(" ".join(own[:at] + words[begin:begin + size] + own[at:]))
    made = {r.doc.doc_id: r.text.split() for r in span_dedup.remove_repeated_passages(documents(spark, texts)).collect()}
    least, most = (cut_by_brute_force(texts, length) for length in (40, 12))
    assert sum(map(len, least)) < sum(len(t.split()) for t in texts) - 1000
    for i in range(60):  # every copy of 40 words goes, and nothing that is no copy of 12
        assert set(most[i]) <= set(made[i]) <= set(least[i])


def test_passages_without_spaces(spark):
    passage = "".join(chr(0x4E00 + 37 * i) for i in range(40)) + "。"
    name = passage[:14]
    texts = [f"甲乙{passage}丙丁", f"戊己{passage}庚辛", f"壬{name}癸"]
    made = {r.doc.doc_id: r for r in span_dedup.remove_repeated_passages(documents(spark, texts)).collect()}
    assert [made[i].text for i in range(3)] == [texts[0], "戊己庚辛", texts[2]]
    assert made[2].n_removed == 0 and made[2].copied_from is None


def test_repeated_passages_of_odd_rows(spark):
    docs = odd_documents(spark)
    made = span_dedup.remove_repeated_passages(docs)
    assert made.count() == docs.count()
    assert made.where("n_removed = 0 and not (text <=> doc.text)").count() == 0
    assert span_dedup.remove_repeated_passages(empty(spark)).count() == 0
