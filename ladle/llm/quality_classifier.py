"""Quality scores by nearest-neighbour voting in a latent-semantic space.

A document's terms are its hashed byte trigrams, and marks for words that repeat
the word before them.  A truncated singular value decomposition of labelled
documents gives the latent space.  The labelled
vectors are broadcast (their number is a parameter, at most max_labelled).
Each document is compared with all of them, in blocks of exact cosine products,
and its nearest neighbours vote with weights that grow with similarity.

Defined results: a NULL or empty text, which is near nothing, scores the share
of good labels; repeated rows score alike; without labels every score is 0.5.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladle.llm.tables import map_batches
from ladle.llm.textkit import segments, utf8

FEATURES = 4096
REPEAT_TERMS = 32  # the last features count repeated words, each of them alike, for weight
BLOCK_ROWS, BLOCK_BYTES = 256, 1 << 20
_FOLD = np.uint32(2654435761)


def trigram_blocks(texts: pa.Array):
    """Counts of hashed byte trigrams and repeated words, a block of rows at a time; long texts are counted in parts."""
    data, offsets = utf8(texts)
    words = segments(data, offsets)
    again = np.zeros(len(words.hash) + 1, np.int64)
    np.cumsum(np.concatenate([[False], words.hash[1:] == words.hash[:-1]])[:len(words.hash)], out=again[1:])
    repeats = again[words.first[1:]] - again[words.first[:-1]]
    lo = 0
    while lo < len(offsets) - 1:
        hi = int(np.searchsorted(offsets, offsets[lo] + BLOCK_BYTES, side="right")) - 1
        hi = min(max(hi, lo + 1), lo + BLOCK_ROWS, len(offsets) - 1)
        counts = np.zeros((hi - lo) * FEATURES, np.int64)
        for a in range(int(offsets[lo]), int(offsets[hi]), BLOCK_BYTES):
            b = min(a + BLOCK_BYTES, int(offsets[hi]) - 2)
            if b <= a:
                break
            part = data[a:b + 2].astype(np.uint32)
            grams = ((part[:-2] << 16 | part[1:-1] << 8 | part[2:]) * _FOLD) >> np.uint32(20)
            row = np.repeat(np.arange(lo, hi), np.diff(np.clip(offsets[lo:hi + 1], a, b)))
            inside = np.arange(a, b) + 2 < offsets[row + 1]
            counts += np.bincount(((row - lo) * FEATURES + grams)[inside], minlength=len(counts))
        block = counts.reshape(-1, FEATURES).astype(np.float32)
        block[:, -REPEAT_TERMS:] = repeats[lo:hi, None]
        yield block
        lo = hi


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


@dataclass
class Neighbours:
    """Labelled documents in the latent space, and how to get there."""

    weights: np.ndarray  # inverse document frequency of each feature
    axes: np.ndarray  # features x dimensions
    vectors: np.ndarray  # labelled documents x dimensions, unit length
    labels: np.ndarray
    nearest: int = 25
    sharpness: float = 16.0

    @classmethod
    def fit(cls, counts: np.ndarray, labels: np.ndarray, dimensions: int = 64) -> Neighbours:
        weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 0.1
        rows = _unit(np.log1p(counts) * weights)
        dice = np.random.default_rng(7)
        basis = dice.standard_normal((rows.shape[1], min(dimensions + 16, *rows.shape)), np.float32)
        for _ in range(4):  # subspace iteration towards the leading right singular vectors
            basis, _ = np.linalg.qr(rows.T @ (rows @ basis))
        _, _, turn = np.linalg.svd(rows @ basis, full_matrices=False)
        axes = np.ascontiguousarray((basis @ turn.T)[:, :dimensions])
        return cls(weights, axes, _unit(rows @ axes), labels.astype(np.float32))

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Similarity-weighted share of good labels among the nearest labelled documents."""
        near = _unit(_unit(np.log1p(counts) * self.weights) @ self.axes) @ self.vectors.T
        k = min(self.nearest, near.shape[1])
        at = np.argpartition(-near, k - 1, axis=1)[:, :k]
        votes = np.maximum(np.take_along_axis(near, at, 1), 0) ** self.sharpness
        prior = float(self.labels.mean())
        return ((votes * self.labels[at]).sum(1) + 1e-6 * prior) / (votes.sum(1) + 1e-6)


def held_out(key: str = "doc_id"):
    """A fifth of the documents, by a checksum of their id: their labels are never learned."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 5 == 0, F.lit(False))


def fit_neighbours(docs: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id",
                   text: str = "text", max_labelled: int = 4000) -> Neighbours | None:
    """Fit on at most max_labelled labelled documents outside the held-out fifth, chosen by a hash of their id."""
    known = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull() & ~held_out(key))
    chosen = known.groupBy(F.col(key).alias("of")).agg(F.min(label).alias("label")).orderBy(
        F.xxhash64(F.col("of"), F.lit(1)), "of").limit(max_labelled)
    texts = docs.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text"))
    rows = texts.join(F.broadcast(chosen), F.col("id") == F.col("of")).select("id", "label", "text")

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [r.astype(np.uint16).tobytes() for block in trigram_blocks(batch.column("text"))
                 for r in np.minimum(block, 65535)]
        return pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label").cast(pa.int32()),
                                           pa.array(found, pa.binary())], ["id", "label", "counts"])

    kind = rows.schema["id"].dataType.simpleString()
    made = map_batches(rows, count, f"id {kind}, label int, counts binary").dropDuplicates(["id"]).orderBy("id").collect()
    if not made:
        return None
    counts = np.stack([np.frombuffer(r.counts, np.uint16) for r in made]).astype(np.float32)
    return Neighbours.fit(counts, np.array([r.label for r in made]))


def score_documents(docs: DataFrame, model: Neighbours | None, key: str = "doc_id", text: str = "text",
                    threshold: float = 0.3) -> DataFrame:
    """Per document: doc_id, held_out, score (0 to 1) and predicted label."""
    rows = docs.select(F.col(key).alias("doc_id"), F.col(text).cast("string").alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rate(batch: pa.RecordBatch) -> pa.RecordBatch:
        model = shared.value
        scores = [np.full(len(b), 0.5) if model is None else model.score(b)
                  for b in trigram_blocks(batch.column("text"))]
        found = np.clip(np.concatenate(scores), 0, 1) if scores else np.zeros(0)
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.float64())], ["doc_id", "score"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return map_batches(rows, rate, f"doc_id {kind}, score double").select(
        "doc_id", held_out("doc_id").alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))
