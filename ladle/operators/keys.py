"""Surrogate keys that are stable across loads.

New natural keys are numbered in key order above the greatest existing id.
The numbering is distributed: keys are range-partitioned and sorted, each
partition's size is counted, and a running offset per partition (a table with
one row per partition, so of bounded size) is broadcast back.  The numbered
keys are checkpointed first, so that the counting pass and the numbering pass
see the same partitions even if executors are lost and tasks rerun.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from ladle.session import checkpoint_root

_POS_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits


def number_rows(keys: DataFrame, key_cols: Sequence[str], id_col: str = "id",
                start: Column | int = 0) -> DataFrame:
    """Give each distinct row of ``keys`` an id start+1, start+2, ... in key order."""
    spark = keys.sparkSession
    checkpoint_root(spark)
    key_cols = list(key_cols)
    ranged = (keys.select(*key_cols).distinct()
              .repartitionByRange(*key_cols)
              .sortWithinPartitions(*key_cols)
              .withColumn("__mid", F.monotonically_increasing_id()))
    ranged = ranged.checkpoint(eager=True)
    part = F.shiftright("__mid", _POS_BITS)
    local = F.col("__mid").bitwiseAND(F.lit((1 << _POS_BITS) - 1))
    sizes = ranged.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__n"))
    # One row per partition: a proven bound, so the running sum may use a
    # single window and the result may be broadcast.
    offsets = sizes.select(
        "__part",
        (F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("__off"))
    base = start if isinstance(start, Column) else F.lit(start)
    return (ranged.withColumn("__part", part)
            .join(F.broadcast(offsets), "__part")
            .select((base.cast("long") + F.coalesce(F.col("__off"), F.lit(0)) + local + 1)
                    .cast("long").alias(id_col), *key_cols))


def max_id(existing: DataFrame | None, id_col: str = "id") -> Column:
    """The greatest existing id as a scalar-subquery column (0 when empty)."""
    if existing is None:
        return F.lit(0).cast("long")
    return F.coalesce(existing.select(F.max(id_col).cast("long")).scalar(), F.lit(0).cast("long"))


def assign_keys(rows: DataFrame, existing: DataFrame | None, key_cols: Sequence[str],
                id_col: str = "id") -> DataFrame:
    """Attach ids to ``rows``: a key already in ``existing`` keeps its id, new keys
    get increasing ids above every existing id."""
    key_cols = list(key_cols)
    if existing is None:
        ids = number_rows(rows, key_cols, id_col)
        return rows.join(ids, key_cols, "left")
    known = existing.select(id_col, *key_cols)
    new_keys = rows.select(*key_cols).join(known, key_cols, "left_anti")
    fresh = number_rows(new_keys, key_cols, id_col, start=max_id(existing, id_col))
    return rows.join(known.unionByName(fresh), key_cols, "left")
