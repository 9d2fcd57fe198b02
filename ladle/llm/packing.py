"""Packs tokenized documents into training sequences of a fixed length.

Best fit with a fixed number of open bins: a piece goes to the open sequence
with the least free space that holds it.  Open sequences are keyed by their
free space in a bitset, so that search is one bit operation; when too many are
open, the fullest closes.  Only documents longer than a sequence are cut.

Defined results: NULL and empty texts are a piece of one end token; repeated
rows are packed each; an empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladle.llm.tables import map_batches, tokenizer_file
from ladle.llm.token_ids import text_ids


def cut_documents(docs: DataFrame, capacity: int = 1024, end_id: int = 2, key: str = "doc_id",
                  text: str = "text", vocabulary: str = "byte_bpe_50k.json", folder: str | None = None,
                  with_ids: bool = True) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, and ids (packed 32-bit) if asked for.

    Only the first piece of a cut document may be shorter than capacity.
    """
    rules, tail = tokenizer_file(vocabulary, folder), end_id.to_bytes(4, "little")
    rows = docs.select(F.col(key).alias("doc_id"), F.col(text).cast("string").alias("text"))

    def cut(batch: pa.RecordBatch) -> pa.Table:
        encode = text_ids(rules).text
        owner, piece, start, length, crc, ids = [], [], [], [], [], []
        for i, value in enumerate(batch.column("text")):
            data = encode(value.as_py()) + tail
            lo, hi = 0, (len(data) // 4 - 1) % capacity + 1
            n = 0
            while lo * 4 < len(data):
                part = data[lo * 4:hi * 4]
                owner.append(i), piece.append(n), start.append(lo), length.append(hi - lo)
                crc.append(zlib.crc32(part))
                if with_ids:
                    ids.append(part)
                lo, hi, n = hi, hi + capacity, n + 1
        made = {"doc_id": batch.column("doc_id").take(pa.array(owner, pa.int64())),
                "piece": pa.array(piece, pa.int32()), "start": pa.array(start, pa.int64()),
                "length": pa.array(length, pa.int64()), "ids_crc32": pa.array(crc, pa.int64())}
        return pa.table(made | ({"ids": pa.array(ids, pa.binary())} if with_ids else {}))

    kind = rows.schema["doc_id"].dataType.simpleString()
    return map_batches(rows, cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"
                       + ", ids binary" * with_ids)


class OpenBins:
    """At most ``most`` partly filled sequences, found by free space."""

    def __init__(self, capacity: int, most: int, first_id: int):
        self.capacity, self.most, self.next_id = capacity, most, first_id
        self.free, self.count = 0, 0  # bit f is set while a sequence with f free places is open
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _take(self, space: int) -> int:
        found = self.bins[space].pop()
        self.count -= 1
        if not self.bins[space]:
            self.free &= ~(1 << space)
        return found

    def place(self, length: int) -> tuple[int, int]:
        """The sequence and offset for a piece."""
        fitting = self.free >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            chosen = self._take(space)
        else:
            if self.count >= self.most:
                self._take((self.free & -self.free).bit_length() - 1)
            chosen, space, self.next_id = self.next_id, self.capacity, self.next_id + 1
        left = space - length
        if left:
            self.bins[left].append(chosen)
            self.free |= 1 << left
            self.count += 1
        return chosen, self.capacity - space


def pack(pieces: DataFrame, tasks: int, capacity: int = 1024, open_bins: int = 1 << 16) -> DataFrame:
    """Add sequence_id and offset to pieces, longest first within each of the given number of tasks."""
    spread = pieces.repartition(tasks)
    ordered = spread.sortWithinPartitions(F.desc("length"), F.col("doc_id"), F.col("piece"))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = OpenBins(capacity, open_bins, TaskContext.get().partitionId() << 40)
        for batch in batches:
            placed = [bins.place(n) for n in batch.column("length").to_pylist()]
            ids, offsets = zip(*placed) if placed else ((), ())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(ids, pa.int64()), pa.array(offsets, pa.int64())],
                [*batch.schema.names, "sequence_id", "offset"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ordered.mapInArrow(fill, f"{fields}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, capacity: int = 1024, with_ids: bool = True, text: str = "text",
                   task_bytes: int = 1 << 26, **cutting) -> DataFrame:
    """Tokenize, cut and pack whole documents; each text is encoded once.

    Each task packs about task_bytes of text: few enough for its memory, and so
    much that its last, part-filled sequences do not matter.
    """
    total = docs.agg(F.sum(F.octet_length(F.col(text).cast("string")).cast("long"))).first()[0] or 0
    pieces = cut_documents(docs, capacity, text=text, with_ids=with_ids, **cutting)
    return pack(pieces, total // task_bytes + 1, capacity)
