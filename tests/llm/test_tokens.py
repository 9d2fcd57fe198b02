"""Token counts, packing and token files against the tokenizers library and exact round trips."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ladle.llm import packing, token_counts, token_files
from ladle.llm.tables import tokenizer_file
from ladle.llm.token_ids import TextIds
from tests.llm.rows import documents, empty, odd_documents, prose

PIECES = ["a", "The", "worth", " ", "  ", "\n", "'s", "'ll", "é", "é", "Σ", "İ", "\x1c", "\xa0", "12", "²", "ª",
          ".", "!?", "<|endoftext|>", "<|", "中文", "👩‍👧", "ﬁ", "\x00"]
wild = st.lists(st.sampled_from(PIECES), max_size=12).map("".join) | st.text(max_size=30)


@pytest.fixture(scope="module")
def library():
    load = lambda name: Tokenizer.from_str(tokenizer_file(name))
    return {name: load(f"{name}.json") for name in ("word_bpe_49k", "byte_bpe_50k")}


def ids_of(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=500, deadline=None)
@given(text=wild)
def test_counts_and_ids_equal_the_library(library, text):
    global _made
    if "_made" not in globals():
        _made = (token_counts.WordCounts(tokenizer_file("word_bpe_49k.json")),
                 TextIds(tokenizer_file("byte_bpe_50k.json")))
    counts, ids = _made
    assert counts.text(text) == len(ids_of(library["word_bpe_49k"], text))
    assert np.frombuffer(ids.text(text), "<u4").tolist() == ids_of(library["byte_bpe_50k"], text)


def test_count_tokens_on_odd_rows(spark, library):
    docs = odd_documents(spark)
    made = sorted(token_counts.count_tokens(docs, limit=2).collect(), key=str)
    expected = sorted(((r.doc_id, len((r.text or "").encode()), n := len(ids_of(library["word_bpe_49k"], r.text)), n > 2)
                       for r in docs.collect()), key=lambda r: str(r))
    assert sorted(map(tuple, made), key=str) == expected
    assert token_counts.count_tokens(empty(spark)).count() == 0


def test_best_fit_takes_the_fullest_sequence_that_fits():
    bins = packing.OpenBins(10, 3, 0)
    assert [bins.place(n) for n in (6, 5, 4, 5, 9)] == [(0, 0), (1, 0), (0, 6), (1, 5), (2, 0)]
    for n in (8, 7, 6):  # the fourth open sequence closes the fullest, number 2
        bins.place(n)
    assert bins.place(1) == (3, 8)


def test_packing_round_trip(spark, library):
    docs = odd_documents(spark)
    rows = packing.pack_documents(docs, capacity=64).collect()
    sequences, texts = defaultdict(list), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length and zlib.crc32(r.ids) == r.ids_crc32
        assert r.length == 64 or r.piece == 0
        sequences[r.sequence_id].append((r.offset, r.length))
        texts[r.doc_id].append((r.piece, r.start, ids))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64
    for r in docs.where("doc_id is not null and doc_id != 5").collect():
        joined = [i for _, _, ids in sorted(texts[r.doc_id]) for i in ids]
        assert joined == ids_of(library["byte_bpe_50k"], r.text) + [2]
    assert packing.pack_documents(empty(spark)).count() == 0


def test_packing_wastes_little(spark):
    docs = documents(spark, [prose(i, 10 + i * 7 % 400) for i in range(400)])
    rows = packing.pack_documents(docs, with_ids=False).collect()
    used = len({r.sequence_id for r in rows})
    assert used <= sum(r.length for r in rows) / 1024 * 1.02 + 1


def test_token_files_round_trip(spark, library):
    docs = odd_documents(spark)
    back = token_files.read_token_files(token_files.write_token_files(docs, shards=3)).collect()
    ordered = sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0))
    assert len(back) == len(ordered)
    by_start = sorted(back, key=lambda r: r.start)
    assert [r.doc_id for r in by_start] == [r.doc_id for r in ordered]
    at = 0
    for r in by_start:
        assert r.start == at
        at += r.n_tokens
    crc = lambda text: zlib.crc32(np.array(ids_of(library["byte_bpe_50k"], text) + [0], "<u4").tobytes())
    assert sorted((str(r.doc_id), r.ids_crc32) for r in back) == sorted((str(r.doc_id), crc(r.text)) for r in ordered)
    assert token_files.read_token_files(token_files.write_token_files(empty(spark))).count() == 0


@settings(max_examples=50, deadline=None)
@given(st.sets(st.integers(-2**63, 2**63 - 1), max_size=300))
def test_key_index_is_minimal_and_perfect(keys):
    keys = np.array(sorted(keys), np.int64)
    index = token_files.KeyIndex.build(keys)
    assert sorted(index.slots(keys)) == [*range(len(keys))]
    again = token_files.KeyIndex.unpack(index.pack(), [len(b) for b in index.bits])
    assert np.array_equal(again.slots(keys), index.slots(keys))


def test_lookup_by_key(spark):
    docs = documents(spark, [prose(i, 20) for i in range(50)], 100)
    path = token_files.write_token_files(docs, shards=1).first().path
    shard = token_files.Shard(path)
    first, found = shard.find(np.array([117, 99, 150, 149]))
    assert found.tolist() == [1, 0, 0, 1] and first[[0, 3]].tolist() == [17, 49]
    assert os.path.basename(path).endswith(".ids")
