"""Set-based table maintenance: each function returns the next table state.

Plain Parquet tables have no MERGE or DELETE, and overwriting a path that the
same plan reads destroys it, so callers write the returned state to a new
location (see :mod:`ladle.operators.store`).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, functions as F


def append_new(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``batch`` whose key is not in ``target``: appending them twice adds nothing."""
    return batch.join(target.select(*keys), list(keys), "left_anti")


def upsert(target: DataFrame, delta: DataFrame, keys: Sequence[str],
           version: Callable[[DataFrame], Column]) -> DataFrame:
    """Insert new keys and replace a stored row only by a newer version.

    ``delta`` holds at most one row per key.  ``version(df)`` gives the order
    in which rows of either side supersede each other; a stored row with an
    equal or greater version stays, so replaying a batch changes nothing.
    Columns other than the keys come from the winning side.
    """
    keys = list(keys)
    cols = [c for c in target.columns if c not in keys]
    t = target.select(*keys, F.struct(*cols).alias("__t"), version(target).alias("__tv"))
    d = delta.select(*keys, F.struct(*cols).alias("__d"), version(delta).alias("__dv"))
    j = t.join(d, keys, "full_outer")
    take_delta = F.col("__t").isNull() | (F.col("__d").isNotNull() & (F.col("__dv") > F.col("__tv")))
    chosen = F.when(take_delta, F.col("__d")).otherwise(F.col("__t"))
    return j.select(*keys, *[chosen.getField(c).alias(c) for c in cols]).select(*target.columns)


def additive_merge(target: DataFrame, delta: DataFrame, keys: Sequence[str],
                   add: Sequence[str], overwrite: Sequence[str]) -> DataFrame:
    """Add measures onto matching stored rows, overwrite descriptive columns,
    insert the rest.  A NULL on either side of a sum gives NULL, as in SQL."""
    keys = list(keys)
    t = target.alias("t")
    d = delta.alias("d")
    j = t.join(d, [F.col(f"t.{k}") == F.col(f"d.{k}") for k in keys], "full_outer")
    both = F.col(f"t.{keys[0]}").isNotNull() & F.col(f"d.{keys[0]}").isNotNull()
    out = []
    for c in target.columns:
        tc, dc = F.col(f"t.`{c}`"), F.col(f"d.`{c}`")
        if c in keys:
            out.append(F.coalesce(tc, dc).alias(c))
        elif c in add:
            out.append(F.when(both, tc + dc).when(F.col(f"t.{keys[0]}").isNotNull(), tc)
                       .otherwise(dc).cast(target.schema[c].dataType).alias(c))
        elif c in overwrite:
            out.append(F.when(F.col(f"d.{keys[0]}").isNotNull(), dc).otherwise(tc).alias(c))
        else:
            out.append(F.coalesce(tc, dc).alias(c))
    return j.select(*out)


def replace_window(target: DataFrame, fresh: DataFrame, in_window: Column) -> DataFrame:
    """Drop the stored rows inside a window and insert their recomputed rows.

    A row whose window test is NULL is kept, as SQL DELETE keeps it.
    """
    return target.where(~F.coalesce(in_window, F.lit(False))).unionByName(fresh)


def type1_merge(target: DataFrame | None, delta: DataFrame, keys: Sequence[str],
                id_col: str = "id", version: Sequence[str] = ()) -> DataFrame:
    """Type-1 upsert: the batch's rows overwrite stored rows of the same key and
    keep their surrogate ids; new keys get new ids above all existing ones.

    ``delta`` has one row per key and no id column.  With ``version``, columns
    of both sides, only a row greater by them overwrites, so an old batch can run
    again; without it the last write wins.  Rows never leave the table.
    """
    from ladle.operators.keys import assign_keys
    keys = list(keys)
    if target is None:
        with_ids = assign_keys(delta, None, keys, id_col)
        return with_ids.select(id_col, *delta.columns)
    if version:
        stored = target.select(*keys, F.struct(*version).alias("__stored"))
        delta = delta.join(stored, keys, "left").where(
            F.col("__stored").isNull() | (F.struct(*version) > F.col("__stored"))).select(*delta.columns)
    with_ids = assign_keys(delta, target, keys, id_col).select(id_col, *delta.columns)
    kept = target.join(delta.select(*keys), keys, "left_anti").select(*with_ids.columns)
    return kept.unionByName(with_ids)
