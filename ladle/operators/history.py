"""Type-2 history: versions opened and closed by changes over time.

Two shapes occur.  A *tracked attribute* (a restaurant's name, a user's
loyalty rank) opens a version whenever its value changes.  A *member list*
(a restaurant's menu) opens, changes and closes one version per member, and
a member missing from a snapshot closes.  Both are computed set-based with
windows partitioned by the entity, so a batch may hold many changes per key
and one batch or many give the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from ladle.functions.calendar import ts_literal
from ladle.schemas import OPEN_END


def _tracked(cols: Sequence[str]) -> Column:
    return F.struct(*[F.col(f"`{c}`") for c in cols])


def versions_from_changes(changes: DataFrame, keys: Sequence[str], order: Sequence[str],
                          tracked: Sequence[str], start_col: str = "active_from",
                          end_col: str = "active_to", open_end=OPEN_END,
                          ts_col: str | None = None) -> DataFrame:
    """One row per opened version from a change log.

    ``changes`` rows are ordered per key by ``order`` (the first column is the
    change time).  The first row opens a version; a row whose tracked values
    differ from the previous row's (NULL equals NULL) closes it at its time
    and opens another; an equal row does nothing.  The version ends at the
    next version's start, or at ``open_end`` (None leaves it NULL).
    """
    ts_col = ts_col or order[0]
    w = Window.partitionBy(*keys).orderBy(*order)
    marked = changes.withColumn("__prev", F.lag(_tracked(tracked)).over(w))
    starts = marked.where(F.col("__prev").isNull()
                          | ~_tracked(tracked).eqNullSafe(F.col("__prev"))).drop("__prev")
    end = F.lead(F.col(ts_col)).over(w)
    if open_end is not None:
        end = F.coalesce(end, ts_literal(open_end))
    versions = starts.withColumn(end_col, end)
    if start_col != ts_col:
        versions = versions.withColumnRenamed(ts_col, start_col)
    return versions


def scd2_merge(dim: DataFrame, changes: DataFrame, keys: Sequence[str], tracked: Sequence[str],
               ts_col: str, start_col: str = "active_from", end_col: str = "active_to",
               open_end=OPEN_END) -> DataFrame:
    """Apply a batch of changes (one row per key and time) to a type-2 table.

    Keys outside the batch are untouched.  For keys in the batch the open
    version is re-evaluated together with the batch's changes; changes at or
    before the open version's start were already applied (a replay) and are
    ignored.  Returns the full next state without ids for new versions
    (column ``id`` is NULL there); see :func:`ladle.operators.keys.assign_keys`.
    """
    keys = list(keys)
    is_open = F.col(end_col) == ts_literal(open_end)
    touched = changes.select(*keys).distinct()
    open_touched = dim.where(is_open).join(touched, keys, "left_semi")
    untouched = dim.join(open_touched.select(*keys, start_col), keys + [start_col], "left_anti")
    bound = open_touched.select(*keys, F.col(start_col).alias("__open_from"))
    fresh = (changes.join(bound, keys, "left")
             .where(F.col("__open_from").isNull() | (F.col(ts_col) > F.col("__open_from")))
             .select(*keys, F.col(ts_col).alias(start_col), *tracked,
                     F.lit(None).cast("long").alias("id")))
    carried = open_touched.select(*keys, start_col, *tracked, F.col("id").cast("long"))
    versions = versions_from_changes(carried.unionByName(fresh), keys, [start_col], tracked,
                                     start_col=start_col, end_col=end_col, open_end=open_end)
    return untouched.unionByName(versions.select(*untouched.columns))


def member_history(history: DataFrame | None, snapshots: DataFrame, parent: str,
                   ts_col: str, members_col: str, child: str, tracked: Sequence[str],
                   start_col: str = "active_from", end_col: str = "active_to",
                   open_end=OPEN_END) -> tuple[DataFrame, DataFrame]:
    """Apply member-list snapshots to a per-member type-2 history.

    ``snapshots``: one row per (parent, time) with an array of member structs
    (an empty array lists no members; NULL arrays must be removed first).  A
    member listed twice in one snapshot counts once, at its first listing.
    ``history`` (or None for a first load) holds rows
    (id, parent, child, tracked..., start, end).

    Returns (next history with ``id`` NULL on new versions, closings): a
    closing row per version closed because its member went missing from a
    snapshot, with the closing time and the closed version's values.
    """
    tracked = list(tracked)
    is_open = F.col(end_col) == ts_literal(open_end)
    if history is not None:
        # Snapshots at or before a parent's last recorded change were applied
        # already (a replayed run); applying them again would rewrite history.
        applied = history.groupBy(parent).agg(
            F.greatest(F.max(start_col), F.max(F.when(~is_open, F.col(end_col)))).alias("__seen"))
        snapshots = (snapshots.join(applied.hint("merge"), parent, "left")
                     .where(F.col("__seen").isNull() | (F.col(ts_col) > F.col("__seen")))
                     .drop("__seen"))
    snap_w = Window.partitionBy(parent).orderBy(ts_col)
    seq = snapshots.select(parent, ts_col, members_col,
                           F.row_number().over(snap_w).alias("__idx"),
                           F.lead(ts_col).over(snap_w).alias("__next"))
    listed = (seq.select(parent, ts_col, "__idx", "__next",
                         F.posexplode(members_col).alias("__pos", "__m"))
              .select(parent, "__idx", "__next", F.col(ts_col).alias("__start"), "__pos",
                      F.col(f"__m.{child}").alias(child),
                      *[F.col(f"__m.{t}").alias(t) for t in tracked]))
    # A member listed twice counts once: its first listing (aggregate, not window).
    first = F.min(F.struct("__pos", *tracked, "__start", "__next"))
    listed = (listed.groupBy(parent, "__idx", child).agg(first.alias("__f"))
              .select(parent, "__idx", child, *[F.col(f"__f.{t}").alias(t) for t in tracked],
                      F.col("__f.__start").alias("__start"), F.col("__f.__next").alias("__next"),
                      F.lit(None).cast("long").alias("id")))
    if history is not None:
        # Open versions stand before the first snapshot; without one, they stay as they are.
        first_snap = seq.where(F.col("__idx") == 1).select(parent, F.col(ts_col).alias("__next"))
        carried = (history.where(is_open).join(first_snap.hint("merge"), parent, "left")
                   .select(parent, F.lit(0).alias("__idx"), child, *tracked,
                           F.col(start_col).alias("__start"), "__next", F.col("id").cast("long")))
        listed = carried.unionByName(listed)
        kept = history.where(~is_open)
    w = Window.partitionBy(parent, child).orderBy("__idx")
    prev_idx = F.lag("__idx").over(w)
    prev_val = F.lag(_tracked(tracked)).over(w)
    starts_run = (prev_idx.isNull() | (prev_idx != F.col("__idx") - 1)
                  | ~_tracked(tracked).eqNullSafe(prev_val))
    next_idx = F.lead("__idx").over(w)
    gap_after = next_idx.isNull() | (next_idx != F.col("__idx") + 1)
    marked = listed.select("*", starts_run.cast("int").alias("__s"), gap_after.alias("__gap"))
    run = F.sum("__s").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    runs = (marked.withColumn("__run", run)
            .groupBy(parent, child, "__run")
            .agg(F.min("__start").alias(start_col),
                 F.max_by(F.struct("__next", "__gap", *tracked), "__idx").alias("__last"),
                 F.max("id").alias("id")))
    versions = runs.select(
        "id", parent, child, *[F.col(f"__last.{t}").alias(t) for t in tracked],
        F.col(start_col),
        F.coalesce(F.col("__last.__next"), ts_literal(open_end)).alias(end_col),
        F.col("__last.__gap").alias("__gap"))
    closings = versions.where(F.col("__gap") & (F.col(end_col) != ts_literal(open_end))).select(
        parent, child, F.col(end_col).alias("closed_at"), *tracked, start_col)
    versions = versions.drop("__gap")
    if history is not None:
        versions = kept.select(*versions.columns).unionByName(versions)
    return versions, closings
