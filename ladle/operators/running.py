"""Running totals over a whole table, split over tasks by range."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, functions as F

from ladle.session import checkpoint_root


def _checkpoint(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def running_totals(df: DataFrame, order: list[Column], values: dict[str, Column],
                   store: Callable[[DataFrame], DataFrame] = _checkpoint) -> DataFrame:
    """Each row with the sum of each value over all rows before it in the given order.

    No task gets all rows or all of a hot key, as long as the order's columns tell
    its rows apart.  The split is stored once, so that the sums per task and the
    sums within them see the same rows; ``store`` says how.
    """
    placed = store(df.withColumns({f"{k}_own": v for k, v in values.items()})
                   .repartitionByRange(*order).withColumn("part", F.spark_partition_id()))
    earlier = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("part").agg(*[F.sum(f"{k}_own").alias(f"{k}_part") for k in values])
    # One row per task of the split above.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", *[F.coalesce(F.sum(f"{k}_part").over(before), F.lit(0)).alias(f"{k}_part")
                                    for k in values])
    made = placed.withColumns({k: F.coalesce(F.sum(f"{k}_own").over(earlier), F.lit(0)) for k in values}).join(
        F.broadcast(starts), "part")
    return made.select(*df.columns, *[(F.col(k) + F.col(f"{k}_part")).cast("long").alias(k) for k in values])
