"""Incremental reading: cursors, bounded batches and time windows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, functions as F

from ladle.functions.calendar import date_literal, midnight, ts_literal
from ladle.operators.asof import asof_lookup
from ladle.operators.running import running_totals


def changed_since(df: DataFrame, ts_col: str, cursor: dt.datetime | None) -> DataFrame:
    """Rows changed strictly after the cursor; every row on a first run (no cursor).

    The comparison reaches the Parquet scan as a pushed filter, so row groups
    wholly at or before the cursor are skipped.
    """
    if cursor is None:
        return df
    return df.where(F.col(ts_col) > ts_literal(cursor))


def bounded_batch(df: DataFrame, ts_col: str, cursor: dt.datetime | None, k: int) -> DataFrame:
    """The k oldest rows after the cursor, extended through rows tying the k-th time.

    The k-th time is found with a top-k (``orderBy().limit(k)``, planned as a
    per-task bounded heap), then the batch is a plain range filter.  Every
    row left out is strictly newer than every row taken.
    """
    after = changed_since(df, ts_col, cursor)
    kth = after.select(ts_col).orderBy(ts_col).limit(k).agg(F.max(ts_col)).scalar()
    return after.where(F.col(ts_col) <= kth)


def batch_starts(df: DataFrame, ts_col: str, k: int) -> DataFrame:
    """When each of the successive bounded batches that drain ``df`` begins: batch_no and ``starts``.

    Batches follow from one another, so a loader finds them one at a time.  Here
    every update time is asked at once where the next batch would begin if one
    began there.  Following these pointers twice, four times, eight times ahead
    reaches all batches in as many steps as the logarithm of their number.
    """
    times = running_totals(df.where(F.col(ts_col).isNotNull()).groupBy(F.col(ts_col).alias("starts")).agg(
        F.count(F.lit(1)).alias("n")), [F.col("starts")], {"before": F.col("n")})
    times = times.select(F.lit(0).alias("all"), "starts", "before", (F.col("before") + F.col("n")).alias("after"),
                         (F.col("before") + F.lit(k - 1)).alias("kth")).checkpoint()
    end = times.agg(F.max("after")).first()[0] or 0
    # A place is the number of rows before it.  The batch ends with the time of its k-th row.
    ahead = asof_lookup(times.select("all", "before", "kth"), times.select("all", F.col("before").alias("at"), "after"),
                        key="all", row_ts="kth", change_ts="at", values=["after"])
    ahead = ahead.select(F.col("before").alias("place"), F.col("after").alias("next")).checkpoint()
    reached = times.where("before = 0").select(F.col("before").alias("place"), F.lit(1).alias("batch_no"))
    steps = 1
    while end:
        jumps = ahead.where(F.col("next") < end)
        found = reached.join(jumps, "place").select(F.col("next").alias("place"), (F.col("batch_no") + steps).alias("batch_no"))
        reached = reached.union(found).checkpoint()
        if ahead.where("place = 0").first()["next"] >= end:
            break
        then = ahead.select(F.col("place").alias("next"), F.col("next").alias("then"))
        ahead = ahead.join(then, "next", "left").select("place", F.coalesce("then", F.lit(end)).alias("next")).checkpoint()
        steps *= 2
    return times.join(reached, F.col("before") == F.col("place")).select("batch_no", "starts")


def number_batches(df: DataFrame, ts_col: str, k: int, col: str = "batch_no") -> DataFrame:
    """Each row with the 1-based number of the bounded batch that takes it (NULL without a time)."""
    starts = batch_starts(df, ts_col, k).select(F.lit(0).alias("__all"), F.col("batch_no").alias(col), "starts")
    return asof_lookup(df.withColumn("__all", F.lit(0)), starts, key="__all", row_ts=ts_col, change_ts="starts",
                       values=[col]).drop("__all")


def high_water_mark(df: DataFrame, col: str) -> Column:
    """Greatest value of a cursor column, as a scalar-subquery column."""
    return df.select(F.max(col)).scalar()


def closed_days(ts: Column, since: dt.datetime | None, today: dt.date) -> Column:
    """since <= ts < midnight of today: closed days only, the running day excluded."""
    upper = ts < midnight(date_literal(today))
    return upper if since is None else (ts >= ts_literal(since)) & upper


def from_previous_month(year: Column, month: Column, today: dt.date) -> Column:
    """The period (year, month) is the calendar month before today's or later.

    Whole months are compared, so in January the window reaches back to the
    previous December.
    """
    first = F.make_date(year, month, F.lit(1))
    return first >= F.add_months(F.trunc(date_literal(today), "month"), -1)


def previous_month_start(today: dt.date) -> dt.date:
    first = today.replace(day=1)
    return (first - dt.timedelta(days=1)).replace(day=1)
