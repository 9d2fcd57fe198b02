"""Token-id shards: raw id payloads with a minimal perfect hash index of the document keys.

A shard file holds, one after another: the payload (all
ids as little-endian integers of 2 bytes if the vocabulary allows, else 4;
documents in key order); the keys in
order; the hash levels (bitmaps); and one index slot per distinct key with the
key's fingerprint, first document and number of documents; and a JSON footer
that says where each part lies.  Looking up a key takes a constant number of
reads, whatever the shard's size.

The index hashes the keys into a bitmap; keys that share a bit go on to the
next, smaller bitmap.  A key's slot is the number of set bits before its own.

Defined results: NULL and empty texts are one end token; rows without a key
are stored first, and are in no index slot; repeated keys share a slot; an
empty table gives no shards.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ladle.llm.stores import locate, new_file
from ladle.llm.tables import map_batches, settle, tokenizer_file, work_folder
from ladle.llm.textkit import mix
from ladle.llm.token_ids import text_ids

SLOT = np.dtype([("print", "<u4"), ("first", "<u4"), ("docs", "<u4")])


def _hash(keys: np.ndarray, level: int) -> np.ndarray:
    return mix(keys.astype(np.int64).view(np.uint64) + mix(np.array([level + 1], np.uint64)))


class KeyIndex:
    """A minimal perfect hash over distinct 64-bit keys: bitmaps, and set bits before each word."""

    def __init__(self, bits: list[np.ndarray]):
        self.bits = bits
        counts = np.concatenate([b.astype(np.int64) for b in bits] or [np.zeros(0, np.int64)])
        self.rank = np.concatenate([[0], np.cumsum(counts)])
        self.base = np.cumsum([0, *map(len, bits)])

    @classmethod
    def build(cls, keys: np.ndarray) -> KeyIndex:
        bits, left = [], keys
        while len(left):
            size = 2 * len(left) + 1
            place = (_hash(left, len(bits)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(place, minlength=size) == 1
            bits.append(alone)
            left = left[~alone[place]]
        return cls(bits)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each key; of a key that was never indexed, any slot or -1."""
        out, open_ = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, bits in enumerate(self.bits):
            place = (_hash(keys[open_], level) % np.uint64(len(bits))).astype(np.int64)
            hit = bits[place]
            out[open_[hit]] = self.rank[self.base[level] + place[hit]]
            open_ = open_[~hit]
        return out

    def pack(self) -> bytes:
        return b"".join(np.packbits(b).tobytes() for b in self.bits)

    @classmethod
    def unpack(cls, data: bytes, sizes: list[int]) -> KeyIndex:
        raw, at, bits = np.frombuffer(data, np.uint8), 0, []
        for n in sizes:
            bits.append(np.unpackbits(raw[at:at + -(-n // 8)], count=n).astype(bool))
            at += -(-n // 8)
        return cls(bits)


def _prints(keys: np.ndarray) -> np.ndarray:
    return (_hash(keys, 1 << 20) >> np.uint64(32)).astype(np.uint32)


def shard_parts(keys: np.ndarray, missing: int, lengths: np.ndarray) -> tuple[dict, dict[str, bytes]]:
    """Header and index sections for documents in key order; the first ``missing`` have no key."""
    distinct, first, docs = np.unique(keys[missing:], return_index=True, return_counts=True)
    index = KeyIndex.build(distinct)
    slots = np.zeros(len(distinct), SLOT)
    at = index.slots(distinct)
    slots["print"][at], slots["first"][at], slots["docs"][at] = _prints(distinct), first + missing, docs
    parts = {"keys": keys.astype("<i8").tobytes(), "ends": np.cumsum(lengths).astype("<i8").tobytes(),
             "levels": index.pack(), "slots": slots.tobytes()}
    return {"missing": missing, "levels": [len(b) for b in index.bits]}, parts


class Shard:
    """Reads one shard file: the index at once, ids only of the documents asked for."""

    def __init__(self, path: str):
        store, inner = locate(path)
        self.file = store.open_input_file(inner)
        tail = self.file.read_at(8, self.file.size() - 8)
        size = int.from_bytes(tail, "little")
        head = json.loads(self.file.read_at(size, self.file.size() - 8 - size))
        part = lambda name: self.file.read_at(*head["at"][name][::-1])
        self.missing, self.kind = head["missing"], np.dtype(head["kind"])
        self.keys, self.ends = np.frombuffer(part("keys"), "<i8"), np.frombuffer(part("ends"), "<i8")
        self.index = KeyIndex.unpack(part("levels"), head["levels"])
        self.slots = np.frombuffer(part("slots"), SLOT)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First document and number of documents of each key; 0 documents if it is absent."""
        if not len(self.slots):
            return np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
        at = self.index.slots(keys)
        slot = self.slots[np.maximum(at, 0)]
        known = (at >= 0) & (slot["print"] == _prints(keys))
        return slot["first"].astype(np.int64), np.where(known, slot["docs"], 0).astype(np.int64)

    def span(self, doc: int) -> tuple[int, int]:
        """Where the document's ids lie in the payload, counted in ids."""
        return int(self.ends[doc - 1]) if doc else 0, int(self.ends[doc])

    def ids(self, doc: int) -> bytes:
        """The document's ids as little-endian 32-bit integers."""
        lo, hi = self.span(doc)
        data = self.file.read_at(self.kind.itemsize * (hi - lo), self.kind.itemsize * lo)
        return np.frombuffer(data, self.kind).astype("<u4").tobytes()


def write_token_files(docs: DataFrame, key: str = "doc_id", text: str = "text", end_id: int = 0,
                      shards: int | None = None, vocabulary: str = "byte_bpe_50k.json",
                      folder: str | None = None) -> DataFrame:
    """Encode every text, write shards in ascending key order, and return their settled manifest.

    Manifest: shard (order), path, n_docs, n_ids, ids_before (in earlier shards).
    The texts are range-partitioned by key, so each task sorts and writes one shard
    while it encodes; only index entries, 16 bytes a document, stay in memory.
    """
    spark, rules, tail = docs.sparkSession, tokenizer_file(vocabulary, folder), end_id.to_bytes(4, "little")
    home = work_folder(spark, "token-files")
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    count = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = rows.repartitionByRange(count, "key").sortWithinPartitions("key", F.xxhash64("text"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, path = text_ids(rules), new_file(home, ".ids")
        kind = "<u2" if coder.library.get_vocab_size() <= 1 << 16 else "<u4"
        keys, lengths, missing, out, written = [], [], 0, None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            if out is None:
                store, inner = locate(path)
                out = store.open_output_stream(inner)
            missing += batch.column("key").null_count
            keys.append(batch.column("key").fill_null(0).to_numpy(zero_copy_only=False))
            for value in batch.column("text"):
                ids = np.frombuffer(coder.text(value.as_py()) + tail, "<u4")
                lengths.append(len(ids))
                written += out.write(ids.astype(kind).tobytes())
        if out is None:
            return
        keys = np.concatenate(keys)
        head, parts = shard_parts(keys, missing, np.array(lengths, np.int64))
        head |= {"kind": kind, "at": {}}
        for name, data in parts.items():
            head["at"][name] = [written, len(data)]
            written += out.write(data)
        footer = json.dumps(head).encode()
        out.write(footer + len(footer).to_bytes(8, "little"))
        out.close()
        low = int(keys[missing]) if missing < len(keys) else None
        yield pa.RecordBatch.from_arrays(
            [pa.array([path]), pa.array([low], pa.int64()), pa.array([missing], pa.int64()),
             pa.array([len(keys)], pa.int64()), pa.array([sum(lengths)], pa.int64())],
            ["path", "low", "missing", "n_docs", "n_ids"])

    made = settle(placed.mapInArrow(write, "path string, low long, missing long, n_docs long, n_ids long"),
                  "token-manifest")
    # One row per shard file: small enough for a single ordered sum.
    order = Window.orderBy(F.desc(F.col("missing") > 0), F.col("low").asc_nulls_first())
    return settle(made.select((F.row_number().over(order) - 1).alias("shard"), "path", "n_docs", "n_ids",
                              (F.sum("n_ids").over(order) - F.col("n_ids")).alias("ids_before")), "token-manifest")


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Every stored document, looked up by its key: doc_id, start, n_tokens, ids_crc32."""
    files = manifest.count()
    spread = manifest.select("path", "ids_before").repartition(max(1, files))

    def read(batch: pa.RecordBatch) -> pa.Table:
        made = []
        for path, before in zip(batch.column("path").to_pylist(), batch.column("ids_before").to_pylist()):
            shard = Shard(path)
            known = shard.keys[shard.missing:]
            first, docs = shard.find(np.unique(known))
            places = np.concatenate([np.arange(shard.missing), np.repeat(first, docs)
                                     + np.arange(docs.sum()) - np.repeat(np.cumsum(docs) - docs, docs)])
            spans = [shard.span(int(d)) for d in places]
            made.append(pa.table({
                "doc_id": pa.array(shard.keys[places], pa.int64(), mask=places < shard.missing),
                "start": pa.array([before + lo for lo, _ in spans], pa.int64()),
                "n_tokens": pa.array([hi - lo for lo, hi in spans], pa.int64()),
                "ids_crc32": pa.array([zlib.crc32(shard.ids(int(d))) for d in places], pa.int64())}))
        return pa.concat_tables(made) if made else None

    return map_batches(spread, read, "doc_id long, start long, n_tokens long, ids_crc32 long")
