"""Text kernels and quality rules against plain Python."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ladle.llm import quality_rules as rules
from ladle.llm import textkit
from tests.llm.rows import documents, empty, odd_documents, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def counted(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = WORD.findall(text)
    grams = list(zip(words, words[1:], words[2:]))
    often, covered, seen, repeats = Counter(grams), set(), set(), 0
    for i, gram in enumerate(grams):
        if often[gram] > 1:
            covered |= {i, i + 1, i + 2}
    for line in text.split("\n"):
        if WORD.search(line):
            repeats += line in seen
            seen.add(line)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeats, len(covered))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.none() | st.text(st.sampled_from("ab é\n\t#\x0b|"), max_size=40), max_size=6))
def test_counts_match_plain_python(texts):
    made = rules.measure_texts(pa.array(texts, pa.string()))
    assert [tuple(int(made[c][i]) for c in COUNTS) for i in range(len(texts))] == [*map(counted, texts)]


def test_pieces_do_not_change_hashes(monkeypatch):
    texts = pa.array([prose(1, 300), "w" * 5000 + " end", None, prose(2, 50)])
    whole = textkit.segments(*textkit.utf8(texts))
    monkeypatch.setattr(textkit, "PIECE", 37)
    parts = textkit.segments(*textkit.utf8(texts))
    for field in ("hash", "start", "end", "first"):
        assert np.array_equal(getattr(whole, field), getattr(parts, field))


def test_sliced_columns_are_read_from_their_offset():
    texts = pa.array(["skip me", "a b", "c"])
    assert np.array_equal(textkit.segments(*textkit.utf8(texts[1:])).hash,
                          textkit.segments(*textkit.utf8(pa.array(["a b", "c"]))).hash)


def test_cutoffs_follow_the_source(spark):
    # "log" writes every word with a mark, "web" never does: the same text is odd only in "web".
    marked = lambda seed: " ".join(w + "#" for w in prose(seed, 80).split())
    web = documents(spark, [prose(i, 80) for i in range(150)] + [marked(900)], 0, source="web")
    log = documents(spark, [marked(i) for i in range(300, 700)], 1000, source="log")
    kept = {r.doc_id for r in rules.keep_good(web.union(log)).collect()}
    assert kept == set(range(150)) | set(range(1000, 1400))


def test_short_and_repetitive_texts_fail(spark):
    docs = documents(spark, [prose(1, 49), prose(2, 50), "buy it now " * 30])
    assert [r.doc_id for r in rules.keep_good(docs).collect()] == [1]


def test_odd_rows_and_columns(spark):
    docs = odd_documents(spark)
    measured = rules.measure(docs)
    judged = rules.judge(measured, rules.cutoffs(measured)).select("doc.text", "m.*", "base_failed", "kept").collect()
    assert len(judged) == docs.count()
    assert all(tuple(r[c] for c in COUNTS) == counted(r.text) for r in judged)
    assert rules.keep_good(docs).columns == docs.columns
    assert rules.keep_good(empty(spark)).count() == 0
