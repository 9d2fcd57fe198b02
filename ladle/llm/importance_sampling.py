"""Draws documents that resemble a target text collection, by importance resampling.

Texts are described by their word runs of one to three words, hashed into a
fixed number of buckets.  A bucket's gain is the logarithm of how much more
often it occurs in the target than in the corpus, and a document's weight is the
sum of its runs' gains.  Gumbel noise, fixed by the document's key, turns the
weights into a draw without replacement: the highest scores are drawn.

Words come with their offsets from a regular-expression pre-tokenizer of the
tokenizers library.  Texts are split once; their buckets, two bytes a run, are
stored, and both the counts and the weights are read from them.

Defined results: NULL, empty and wordless texts have no runs, weight 0, and are
not drawn; a NULL key is hashed as empty text and comes last among equal scores;
repeated rows are scored alike and can each be drawn; an empty target or corpus
counts as one of no runs.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import PreTokenizer, Split

from ladle.llm.tables import map_batches, running_totals, settle
from ladle.llm.textkit import per_row

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
BREAK = re.compile(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")
PIECE = 1 << 20
LONGEST_RUN = 3


@lru_cache(maxsize=1)
def _splitter() -> PreTokenizer:
    return Split(Regex(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), behavior="removed")


def word_pieces(text: bytes) -> Iterator[list[str]]:
    """The words of a text with A-Z in lower case, about a megabyte of text at a time."""
    data, lo = text.translate(LOWER), 0
    while lo < len(data):
        hi = min(len(data), lo + PIECE)
        if hi < len(data):
            stop = BREAK.search(data, hi)
            hi = stop.start() if stop else len(data)
        yield [word for word, _ in _splitter().pre_tokenize_str(data[lo:hi].decode())]
        lo = hi


def run_buckets(text: bytes, buckets: int) -> tuple[int, np.ndarray]:
    """Number of words, and the bucket of every run of one to three words."""
    count, kept, found, crc = 0, [], [], zlib.crc32
    for words in word_pieces(text):
        if not words:
            continue
        old, count = len(kept), count + len(words)
        words = kept + words
        line = " ".join(words).encode()
        spaces = np.flatnonzero(np.frombuffer(line, np.uint8) == 32).tolist()
        starts, ends = [0, *[s + 1 for s in spaces]], [*spaces, len(line)]
        for n in range(1, LONGEST_RUN + 1):  # a run's offsets: its first word's start and its last word's end
            last = max(old, n - 1)
            found += [crc(line[a:b]) for a, b in zip(starts[last - n + 1:], ends[last:])]
        kept = words[1 - LONGEST_RUN:]
    return count, np.array(found, np.uint32) % np.uint32(buckets)


def bucket_runs(rows: DataFrame, text: str, buckets: int) -> DataFrame:
    """The rows without their text, with n_words and the packed 16-bit buckets of their runs."""
    if not 0 < buckets <= 1 << 16:
        raise ValueError("between 1 and 65,536 buckets")
    others = [c for c in rows.columns if c != text]

    def split(batch: pa.RecordBatch) -> pa.RecordBatch:
        made = [run_buckets(value.as_buffer().to_pybytes() if value.is_valid else b"", buckets)
                for value in batch.column(text)]
        return pa.RecordBatch.from_arrays(
            [*[batch.column(c) for c in others], pa.array([n for n, _ in made], pa.int64()),
             pa.array([runs.astype("<u2").tobytes() for _, runs in made], pa.binary())], [*others, "n_words", "runs"])

    kept = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in others)
    return map_batches(rows.withColumn(text, F.col(text).cast("string")), split,
                       f"{kept}{', ' * bool(others)}n_words long, runs binary")


def _packed(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All buckets of a batch, and each row's range in them."""
    _, ends, data = column.buffers()
    edges = np.frombuffer(ends, np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64) // 2
    found = np.frombuffer(data, "<u2") if data is not None else np.zeros(0, "<u2")
    return found[edges[0]:edges[-1]], edges - edges[0]


def bucket_counts(bucketed: DataFrame, buckets: int, name: str) -> DataFrame:
    """How many runs fall in each bucket: at most one row per bucket; counted in each task before the shuffle."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(_packed(batch.column("runs"))[0], minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", name])

    return bucketed.select("runs").mapInArrow(count, f"bucket long, {name} long").groupBy("bucket").agg(
        F.sum(name).alias(name))


def bucket_gains(corpus: DataFrame, target: DataFrame, buckets: int) -> np.ndarray:
    """The gain of each bucket in thousandths; one number per bucket comes to the planner."""
    every = corpus.sparkSession.range(buckets).select(F.col("id").alias("bucket"))
    counts = settle(every.join(bucket_counts(corpus, buckets, "s"), "bucket", "left").join(
        bucket_counts(target, buckets, "t"), "bucket", "left").fillna(0), "bucket-counts")
    total = counts.agg(F.sum("s").alias("s"), F.sum("t").alias("t")).first()
    more = ((F.col("t") + 1.0) * F.lit(total.s + float(buckets))) / (
        (F.col("s") + 1.0) * F.lit(total.t + float(buckets)))
    rows = counts.orderBy("bucket").select(F.floor(1000 * F.log(more)).alias("gain")).toArrow()
    return rows["gain"].to_numpy().astype(np.int64)


def gumbel_noise(key: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, fixed by the seed and the key."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, key: str = "doc_id", text: str = "text",
             min_words: int = 20, buckets: int = 10_000, seed: int = 42) -> DataFrame:
    """Per document: doc_id, n_words, n_features (runs), weight, score, and its rank if it is drawn.

    Drawn are the highest scores, ``percent`` of all documents of min_words or more.
    """
    rows = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    bucketed = settle(bucket_runs(rows, "text", buckets), "run-buckets")
    wanted = settle(bucket_runs(target.select(F.col(text).alias("text")), "text", buckets), "target-buckets")
    gains = docs.sparkSession.sparkContext.broadcast(bucket_gains(bucketed, wanted, buckets))

    def weigh(batch: pa.RecordBatch) -> pa.RecordBatch:
        runs, edges = _packed(batch.column("runs"))
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("n_words"), pa.array(np.diff(edges)),
             pa.array(per_row(gains.value[runs], edges))], ["doc_id", "n_words", "n_features", "weight"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    scored = map_batches(bucketed, weigh, f"doc_id {kind}, n_words long, n_features long, weight long").withColumn(
        "score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed))
    able = F.col("n_words") >= min_words
    order = [F.desc(able), F.desc("score"), F.asc_nulls_last("doc_id"), F.col("n_features")]
    ranked = running_totals(scored, order, {"before": F.lit(1)}, "scored-documents")
    drawn = bucketed.where(able).count() * percent // 100
    return ranked.select("doc_id", "n_words", "n_features", "weight", "score",
                         F.when(F.col("before") < drawn, F.col("before") + 1).alias("rank"))
