"""Picking one row per key without a window.

``max(struct(order..., rest...))`` is an ordinary aggregate, so Spark combines
it map-side before the shuffle: a key that holds a third of all rows (a burst
of repeated copies, say) is reduced in every task and never lands whole in
one.  Struct comparison puts nulls lowest, field by field.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from ladle.functions.calendar import micros_between


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a TIMESTAMP_NTZ, independent of time zone."""
    return micros_between(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def earliest(ts: Column) -> Column:
    """Order key under which the earliest timestamp is the greatest."""
    return -epoch_micros(ts)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                   keep: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row greatest by ``order`` (nulls lowest).

    Remaining ties are broken by the kept columns themselves, so the choice
    is deterministic; exact repeats are interchangeable.
    """
    keys = list(keys)
    keep = [c for c in (keep if keep is not None else df.columns) if c not in keys]
    packed = F.struct(*[o.alias(f"__o{i}") for i, o in enumerate(order)],
                      *[_q(c).alias(c) for c in keep])
    picked = df.groupBy(*[_q(k) for k in keys]).agg(F.max(packed).alias("__pick"))
    return picked.select(*[_q(k) for k in keys], *[F.col(f"__pick.`{c}`").alias(c) for c in keep])


# Order versions are ranked by update time, then status; versions still tied
# (distinct rows captured in the same instant) are ranked by these fields so
# that every job picks the same version.  Greatest wins, NULL lowest.
ORDER_VERSION_RANK = ("update_ts", "final_status", "date", "user.id", "restaurant.id", "cost",
                      "payment")


def latest_order_versions(order_docs: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Each order's latest version: greatest update_ts, ties to greatest final_status."""
    return latest_per_key(order_docs, ["_id"], [F.col(c) for c in ORDER_VERSION_RANK], keep)


def latest_order_headers(order_docs: DataFrame, *per: str) -> DataFrame:
    """The latest version's order_key, order_status, user_id, restaurant_id and ts of each
    order, or of each order and value of the columns ``per``.  The rank holds these fields,
    so nothing else is shuffled."""
    rank = F.struct(*[F.col(c).alias(f"r{i}") for i, c in enumerate(ORDER_VERSION_RANK)])
    at = {c: f"v.r{i}" for i, c in enumerate(ORDER_VERSION_RANK)}
    return order_docs.groupBy(F.col("_id").alias("order_key"), *per).agg(F.max(rank).alias("v")).select(
        "order_key", *per, F.col(at["final_status"]).alias("order_status"), F.col(at["user.id"]).alias("user_id"),
        F.col(at["restaurant.id"]).alias("restaurant_id"), F.col(at["date"]).alias("ts"))


def spread_small_input(df: DataFrame, unique_key: str) -> DataFrame:
    """Hash-spread an input that arrives in fewer splits than there are cores.

    CPU-heavy per-row work (parsing JSON payloads, say) then uses every core.
    An input already split at least that finely -- any table of real size --
    is returned as it is, so large jobs pay no extra shuffle.  The key must be
    unique, so no split can be hot.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, unique_key)
