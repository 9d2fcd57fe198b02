"""Token counts by byte-pair merging, without producing token ids.

A word's symbols form a linked list; a heap holds the adjacent pairs that the
vocabulary can merge.  The pair of lowest rank is merged until none is left,
so the count is the number of initial symbols minus the number of merges.
Words repeat, so each task counts a word once and remembers it.

Defined results: NULL counts as empty text; empty texts have 0 tokens; special
strings inside a text count as one token, as the vocabulary's library has it.
"""

from __future__ import annotations

import heapq
import json
import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ladle.llm.tables import map_batches, tokenizer_file
from ladle.llm.vocabulary import Remembered, byte_letters, plain, split_bare


def merged_length(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """Number of symbols left after all merges, lowest rank first and leftmost among equals."""
    left = len(symbols)
    before, after = list(range(-1, left - 1)), [*range(1, left), -1]
    heap = [(rank, i, i + 1) for i in range(left - 1)
            if (rank := ranks.get((symbols[i], symbols[i + 1]))) is not None]
    heapq.heapify(heap)
    while heap:
        rank, a, b = heapq.heappop(heap)
        if after[a] != b or ranks.get((symbols[a], symbols[b])) != rank:
            continue  # one side has been merged since
        symbols[a] += symbols[b]
        symbols[b] = ""
        left -= 1
        after[a] = after[b]
        after[b] = -1
        if after[a] >= 0:
            before[after[a]] = a
        for x, y in ((before[a], a), (a, after[a])):
            if x >= 0 and y >= 0 and (rank := ranks.get((symbols[x], symbols[y]))) is not None:
                heapq.heappush(heap, (rank, x, y))
    return left


class WordCounts:
    """Counts tokens by a vocabulary file's rules; remembers the words it has counted."""

    def __init__(self, vocabulary: str):
        library, spec = Tokenizer.from_str(vocabulary), json.loads(vocabulary)
        pairs = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        self.suffix = spec["model"]["end_of_word_suffix"] or ""
        self.normalizer, self.splitter = library.normalizer, library.pre_tokenizer
        self.special = re.compile("|".join(re.escape(t["content"]) for t in spec["added_tokens"]) or "(?!)")
        self.words = Remembered(lambda word: self._word(byte_letters(word)), 1_000_000)
        self.stretches = Remembered(self._stretch, 300_000)

    def _word(self, letters: str) -> int:
        symbols = list(letters)
        symbols[-1] += self.suffix
        return merged_length(symbols, self.ranks)

    def _stretch(self, stretch: str) -> int:
        """Tokens of a stretch without spaces; white space only separates words."""
        if "<" not in stretch and plain(stretch) and "İ" not in stretch:
            return sum(map(self.words.__getitem__, split_bare(stretch.lower())))
        found = len(self.special.findall(stretch))
        return found + sum(self._word(word) for part in self.special.split(stretch)
                           for word, _ in self.splitter.pre_tokenize_str(self.normalizer.normalize_str(part)))

    def text(self, text: str | None) -> int:
        return sum(map(self.stretches.__getitem__, text.split(" "))) if text else 0


@lru_cache(maxsize=1)
def word_counts(vocabulary: str) -> WordCounts:
    """One counter per Python worker, so that later tasks find its words counted."""
    return WordCounts(vocabulary)


def count_tokens(docs: DataFrame, key: str = "doc_id", text: str = "text", limit: int = 2048,
                 vocabulary: str = "word_bpe_49k.json", folder: str | None = None) -> DataFrame:
    """Per document: key, UTF-8 bytes, tokens, and whether the tokens exceed limit.

    The vocabulary must drop white space between words (as word_bpe_49k does).
    """
    rules = tokenizer_file(vocabulary, folder)
    rows = docs.select(F.col(key).alias("doc_id"), F.col(text).cast("string").alias("text"),
                       F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"))

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        of = word_counts(rules).text
        tokens = pa.array([of(t.as_py()) for t in batch.column("text")], pa.int64())
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), tokens],
                                          ["doc_id", "n_bytes", "n_tokens"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return map_batches(rows, count, f"doc_id {kind}, n_bytes long, n_tokens long").withColumn(
        "over_limit", F.col("n_tokens") > limit)
