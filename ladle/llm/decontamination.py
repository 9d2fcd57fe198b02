"""Finds benchmark items in training documents, edited or paraphrased copies included.

Every word trigram of an item is a seed.  The words around each seed found in a
document are aligned with the item by Smith-Waterman.  The score is the
alignment's share of a perfect one, so a copy with a few changed, missing or
added words still scores high.  A copy needs three unbroken words in a row to be found.

Tasks write the items to the shared folder in blocks and compare each slice of
documents with one block after another, so a benchmark of any size fits: the
driver sees file names only, and a worker holds one block at a time.

Defined results: NULL and empty texts match nothing; items of fewer than three
words say too little to be copies and are ignored; repeated items and documents
are reported each; of equally good alignments the earliest in the text counts.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladle.llm.stores import locate, new_file
from ladle.llm.tables import map_batches, work_folder
from ladle.llm.textkit import Segments, among, byte_set, runs, segments, utf8

SEED_WORDS = 3
BLOCK_BYTES = 1 << 23
NOT_LETTERS = byte_set(bytes(b for b in range(128) if not chr(b).isalnum()))
PAD_ITEM, PAD_TEXT = np.uint64(1), np.uint64(2)  # equal to no word and not to each other


def _words(texts: pa.Array) -> Segments:
    return segments(*utf8(texts), breaks=NOT_LETTERS, fold_case=True)


def _seeds(words: Segments) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, row and place in the row of each trigram."""
    keys, at = runs(words, SEED_WORDS)
    row = words.row[at]
    return keys, row, at - words.first[row]


@dataclass
class Items:
    """A block of benchmark items: ids, word hashes, and trigrams with their item and place."""

    ids: list
    words: list[np.ndarray]
    seeds: np.ndarray
    item: np.ndarray
    place: np.ndarray

    @classmethod
    def of(cls, ids: list, texts: list[str]) -> Items:
        words = _words(pa.array(texts, pa.string()))
        keys, item, place = _seeds(words)
        order = np.argsort(keys, kind="stable")
        parts = np.split(words.hash, words.first[1:-1]) if texts else []
        return cls(ids, parts, keys[order], item[order], place[order])


def align(items: list[np.ndarray], texts: list[np.ndarray], gap: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
    """Smith-Waterman score of each pair as a share of a perfect match, and the text word where it ends.

    A match counts 2, a changed word -1, a missing or added word -gap.  All pairs
    advance together, an item word at a time; gaps in the text are a running maximum.
    """
    n, width = max(map(len, items)), max(map(len, texts))
    rows = np.full((len(items), n), PAD_ITEM)
    cols = np.full((len(items), width), PAD_TEXT)
    for i, (a, b) in enumerate(zip(items, texts)):
        rows[i, :len(a)], cols[i, :len(b)] = a, b
    slope = gap * np.arange(width + 1, dtype=np.float32)
    score = np.zeros((len(items), width + 1), np.float32)
    best, end = np.zeros(len(items), np.float32), np.zeros(len(items), np.int64)
    for i in range(n):
        step = np.where(rows[:, i:i + 1] == cols, np.float32(2), np.float32(-1))
        above = score - gap
        above[:, 1:] = np.maximum(above[:, 1:], score[:, :-1] + step)
        above[:, 0] = 0
        score = np.maximum(np.maximum.accumulate(np.maximum(above, 0) + slope, axis=1) - slope, 0)
        at = score.argmax(axis=1)
        top = score[np.arange(len(items)), at]
        end = np.where(top > best, at - 1, end)
        best = np.maximum(best, top)
    return best / (2 * np.array([len(a) for a in items])), end


def find_items(words: Segments, seeds: tuple[np.ndarray, np.ndarray, np.ndarray], items: Items, least_score: float,
               group: int = 256) -> list[tuple[int, int, float, int]]:
    """(row, item, score, last matching word) for the best alignment of each row and item."""
    keys, row, place = seeds
    hit = np.flatnonzero(among(keys, items.seeds))
    lo, hi = (np.searchsorted(items.seeds, keys[hit], side) for side in ("left", "right"))
    each = np.repeat(np.arange(len(hit)), hi - lo)
    seed = np.arange(len(each)) - np.repeat(np.cumsum(hi - lo) - (hi - lo), hi - lo) + lo[each]
    item, row = items.item[seed], row[hit][each]
    sizes = np.array([len(w) for w in items.words], np.int64)
    shift = place[hit][each] - items.place[seed]  # where the item would begin in the text
    windows = np.unique(np.stack([row, item, shift // np.maximum(sizes[item], 1)], 1), axis=0)
    found: dict[tuple[int, int], tuple[float, int]] = {}
    for part in (windows[i:i + group] for i in range(0, len(windows), group)):
        size = sizes[part[:, 1]]
        start = np.maximum(part[:, 2] * size - size // 2, 0)
        first, last = words.first[part[:, 0]], words.first[part[:, 0] + 1]
        begin, stop = first + start, np.minimum(first + (part[:, 2] + 2) * size + size // 2, last)
        pairs = [(items.words[i], words.hash[a:b]) for i, a, b in zip(part[:, 1], begin, stop)]
        # A score is at most the share of the item's words that the text has; common trigrams end here.
        near = np.array([np.isin(item_words, around).mean() >= least_score for item_words, around in pairs])
        if not near.any():
            continue
        part, start = part[near], start[near]
        scores, ends = align(*zip(*(pair for pair, is_near in zip(pairs, near) if is_near)))
        for (r, i, _), score, end in zip(part.tolist(), scores.tolist(), (ends + start).tolist()):
            if score >= least_score and score > found.get((r, i), (0.0, 0))[0]:
                found[r, i] = (score, end)
    return [(r, i, score, end) for (r, i), (score, end) in sorted(found.items())]


def store_items(benchmark: DataFrame, key: str, text: str, block_items: int) -> list[str]:
    """Write the items in blocks of at most block_items to the shared folder; returns the files' paths."""
    home = work_folder(benchmark.sparkSession, "benchmark-items")
    rows = benchmark.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text")).where(
        F.col("text").isNotNull())
    size = rows.agg(F.count("*").alias("items"), F.sum(F.octet_length("text").cast("long")).alias("bytes")).first()
    blocks = max(-(-size["items"] // block_items), (size["bytes"] or 0) // BLOCK_BYTES, 1)

    def write(batch: pa.RecordBatch) -> pa.RecordBatch:
        paths = []
        for first in range(0, len(batch), block_items):
            paths.append(new_file(home, ".arrow"))
            store, inner = locate(paths[-1])
            with store.open_output_stream(inner) as out, pa.ipc.new_file(out, batch.schema) as block:
                block.write_batch(batch.slice(first, block_items))
        return pa.RecordBatch.from_arrays([pa.array(paths, pa.string())], ["path"])

    return [r.path for r in map_batches(rows.repartition(blocks), write, "path string", BLOCK_BYTES).collect()]


@lru_cache(maxsize=1)
def read_items(path: str) -> Items:
    """A stored block; the last one read stays in the worker's memory."""
    store, inner = locate(path)
    with store.open_input_file(inner) as source:
        block = pa.ipc.open_file(source).read_all()
    return Items.of(block.column("id").to_pylist(), block.column("text").to_pylist())


def match_items(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_key: str = "item_id",
                item_text: str = "text", least_score: float = 0.5, block_items: int = 10_000) -> DataFrame:
    """The documents' columns as struct ``doc``, and ``matches``: item, score and last matching word of each copy."""
    item_type = benchmark.schema[item_key].dataType.simpleString()
    kind = f"array<struct<item_id:{item_type},score:double,last_word:bigint>>"
    rows = docs.select(F.struct("*").alias("doc"), F.col(text).cast("string").alias("text"),
                       F.array().cast(kind).alias("matches"))
    blocks = store_items(benchmark, item_key, item_text, block_items)

    def match(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = _words(batch.column("text"))
        seeds, lists = _seeds(words), [[] for _ in range(len(batch))]
        for items in map(read_items, blocks):
            for row, item, score, end in find_items(words, seeds, items, least_score):
                lists[row].append({"item_id": items.ids[item], "score": score, "last_word": end})
        return pa.RecordBatch.from_arrays(
            [batch.column("doc"), pa.array(lists, batch.column("matches").type)], ["doc", "matches"])

    found = map_batches(rows, match, f"doc {rows.schema['doc'].dataType.simpleString()}, matches {kind}")
    return found.withColumn("matches", F.sort_array("matches"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that hold no copy of a benchmark item, columns unchanged."""
    return match_items(docs, benchmark, **options).where(F.size("matches") == 0).select("doc.*")
