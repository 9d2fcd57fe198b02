"""Balanced shards by vector bin packing: bytes, tokens and rows jointly.

Equal texts form a group and share a shard.  Groups are placed largest first,
each where the dot product of its sizes with the shard's residual capacity is
highest.  Placing needs an order over all groups, so it works on a bounded
number of units: every group that holds more than a small share of the corpus
is a unit of its own (there can be few of those), and the rest are hashed into
a fixed number of units.

Defined results: a NULL text counts no bytes, and NULL texts are one group;
repeated rows are numbered each; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ladle.llm.tables import settle

SIZES = ("size", "tokens", "rows")


def place(units: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each unit (rows of sizes), greedily by dot product with residual capacity.

    The first size is binding: only shards with room for it are considered, or
    the emptiest if none has.  A large group may overfill a shard in the others.
    """
    total = np.maximum(units.sum(axis=0), 1.0)
    share = units / total
    left = np.full((shards, units.shape[1]), 1.0 / shards)
    out = np.zeros(len(units), np.int32)
    for i in np.argsort(-share.max(axis=1), kind="stable"):
        score = np.maximum(left, 0) @ share[i]
        room = left[:, 0] >= share[i, 0]
        out[i] = np.argmax(np.where(room, score, -1) if room.any() else left[:, 0])
        left[out[i]] -= share[i]
    return out


def assign_shards(docs: DataFrame, shards: int = 8, key: str = "doc_id", text: str = "text",
                  tokens: Column | None = None, units: int = 4096, slot_rows: int = 250_000) -> DataFrame:
    """Per document: doc_id, size (bytes plus 1), text_crc32, shard and a gapless slot in it.

    ``tokens`` counts a document's tokens; by default its spaces stand for them.
    """
    value = F.coalesce(F.col(text).cast("string"), F.lit(""))
    words = F.octet_length(value) - F.octet_length(F.replace(value, F.lit(" "), F.lit(""))) + 1
    rows = settle(docs.select(
        F.col(key).alias("doc_id"), (F.octet_length(value) + 1).cast("long").alias("size"),
        F.crc32(F.encode(value, "UTF-8")).alias("text_crc32"), F.xxhash64(F.col(text)).alias("text_hash"),
        (words if tokens is None else tokens).cast("long").alias("tokens"), F.lit(1).cast("long").alias("rows")),
        "shard-sizes")
    total = rows.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in SIZES]).first()

    sums = [F.sum(c).alias(c) for c in SIZES]
    groups = rows.groupBy("text_hash").agg(*sums)
    large = F.lit(False)
    for c in SIZES:  # at most ``units`` groups can exceed this share of one size
        large = large | (F.col(c) > total[c] / units)
    hashed = F.pmod("text_hash", F.lit(units))
    made = settle(groups.withColumn("large", large).groupBy(
        F.when(F.col("large"), F.col("text_hash")).alias("own"),
        F.when(~F.col("large"), hashed).alias("bucket")).agg(*sums), "shard-units")
    found = made.orderBy("own", "bucket").collect()  # at most 4 * units rows
    chosen = place(np.array([[u[c] for c in SIZES] for u in found], float).reshape(-1, len(SIZES)), shards)

    table = lambda name, type_: rows.sparkSession.createDataFrame(
        [(u[name], int(s)) for u, s in zip(found, chosen) if u[name] is not None], f"{name} {type_}, {name}_shard int")
    parts = max(64, -(-total["rows"] // slot_rows))
    placed = settle(
        rows.join(F.broadcast(table("own", "long")), F.col("text_hash") == F.col("own"), "left")
        .join(F.broadcast(table("bucket", "long")), hashed == F.col("bucket"), "left")
        .select("doc_id", "size", "text_crc32", F.coalesce("own_shard", "bucket_shard").alias("shard"),
                F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(parts)).alias("part")), "shard-rows")

    counts = placed.groupBy("shard", "part").count()
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    inner = Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32")
    return placed.withColumn("at", F.row_number().over(inner) - 1).join(starts, ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("at")).cast("long").alias("slot"))
