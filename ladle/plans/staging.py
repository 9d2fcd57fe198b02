"""Staging loaders: snapshots, the outbox, documents and the delivery feed.

Each loader has a pure *run* function (previous staged state, a batch, a
cursor -> next state and next cursor) and an entry point that loads a whole
source folder.  Runs are replay-safe: appends skip keys already staged and
upserts never let an older version replace a newer one, so a job stopped
between writing data and saving its cursor can simply run again.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from ladle.functions.calendar import ts_literal
from ladle.functions.documents import canonical_json
from ladle.operators.incremental import bounded_batch
from ladle.operators.latest import latest_per_key
from ladle.operators.merge import append_new, upsert
from ladle.operators.store import StateStore
from ladle.plans.model import staged_couriers, staged_deliveries
from ladle.schemas import (DELIVERY_COLUMNS, DELIVERY_START_TS, DOCUMENT_BATCH_ROWS,
                           DOCUMENT_START_TS, OUTBOX_START_ID)
from ladle.session import new_state_dir
from ladle.sources.tables import Sources


@dataclass(frozen=True)
class DocumentKind:
    """How one document collection is staged: its fields, in the order they are
    written, and the tie-break among versions sharing an update time."""

    name: str
    columns: tuple[str, ...]
    tie_break: tuple[str, ...]  # expressions, greatest wins


USERS = DocumentKind("users", ("_id", "name", "login", "registration_ts", "update_ts"),
                     ("name", "login"))
RESTAURANTS = DocumentKind("restaurants", ("_id", "name", "update_ts", "menu"),
                           ("name", "size(menu)"))
ORDERS = DocumentKind("orders", ("_id", "date", "update_ts", "final_status", "user", "restaurant",
                                 "order_items", "cost", "payment", "bonus_payment", "bonus_grant",
                                 "statuses"), ("final_status",))


def canonical_versions(docs: DataFrame, kind: DocumentKind) -> DataFrame:
    """Every document row as (object_id, update_ts, object_value JSON text)."""
    cols = list(kind.columns)
    return docs.select(F.col("_id").alias("object_id"), "update_ts",
                       canonical_json(docs.schema, cols).alias("object_value"))


def latest_documents(docs: DataFrame, kind: DocumentKind) -> DataFrame:
    """Each document's latest version (greatest update_ts, then the tie-break)."""
    order = [F.col("update_ts"), *[F.expr(e) for e in kind.tie_break]]
    latest = latest_per_key(docs, ["_id"], order, keep=list(kind.columns))
    return canonical_versions(latest, kind).select("object_id", "object_value", "update_ts")


def _staged_version(kind: DocumentKind):
    """Supersession order of staged rows: update time, then the kind's tie-break
    read back from the staged JSON."""
    def version(df: DataFrame):
        parts = [F.col("update_ts")]
        for e in kind.tie_break:
            if e.startswith("size("):
                field = e[5:-1]
                parts.append(F.json_array_length(F.get_json_object("object_value", f"$.{field}")))
            else:
                parts.append(F.get_json_object("object_value", f"$.{e}"))
        return F.struct(*parts)
    return version


def document_run(staged: DataFrame | None, docs: DataFrame, kind: DocumentKind,
                 cursor: dt.datetime | None, k: int | None = DOCUMENT_BATCH_ROWS):
    """One staging run: the bounded batch after the cursor, upserted by id.

    Returns (next staged table, next cursor).  The cursor becomes the
    batch's greatest update_ts (a scalar read from the batch), or stays when
    the batch is empty.
    """
    after = docs.where(F.col("update_ts") > ts_literal(cursor)) if cursor else docs
    batch = bounded_batch(docs, "update_ts", cursor, k) if k else after
    delta = latest_documents(batch, kind)
    top = batch.agg(F.max("update_ts").alias("m")).first()["m"]
    if staged is None:
        return delta, (top or cursor)
    return upsert(staged, delta, ["object_id"], _staged_version(kind)), (top or cursor)


def outbox_run(staged: DataFrame | None, outbox: DataFrame, last_id: int):
    """Copy outbox rows above the id cursor; keys already staged are skipped."""
    batch = outbox.where(F.col("id") > F.lit(last_id)).select("id", "event_ts", "event_type",
                                                             "event_value")
    new = batch if staged is None else append_new(staged, batch, ["id"])
    top = batch.agg(F.max("id").alias("m")).first()["m"]
    return new, (last_id if top is None else top)


def delivery_pull(staged: DataFrame | None, pull: DataFrame, cursor: dt.datetime):
    """Apply one pull of delivery records: keep each new delivery id's earliest
    copy and drop ids already staged.  The cursor (the greatest order_ts
    loaded) is what the next request to the service starts from, inclusively."""
    fresh = staged_deliveries(pull)
    new = fresh if staged is None else append_new(staged, fresh, ["delivery_id"])
    top = pull.agg(F.max("order_ts").alias("m")).first()["m"]
    return new, (max(cursor, top) if top is not None else cursor)


def drop_overlap(loaded: DataFrame, pull: DataFrame) -> DataFrame:
    """Records of a new pull not already loaded, one per delivery id."""
    return append_new(loaded.select("delivery_id").distinct(), staged_deliveries(pull),
                      ["delivery_id"]).select(*DELIVERY_COLUMNS)


def stage_records(src: Sources, store: StateStore) -> DataFrame:
    """Stage the document collections and the outbox, each as a table of its own, and
    return all staged records: source, object_id, update_ts and object_value.

    ``src`` may be columnar tables or exports; the staged records are the same.
    """
    staged = []
    for table, kind in (("user_docs", USERS), ("restaurant_docs", RESTAURANTS), ("order_docs", ORDERS)):
        new, _cursor = document_run(None, getattr(src, table), kind, None, k=None)
        staged.append((kind.name, new))
    staged.append(("outbox", src.outbox.select(F.col("id").cast("string").alias("object_id"),
                                               F.col("event_value").alias("object_value"),
                                               F.col("event_ts").alias("update_ts"))))
    saved = [(name, store.save(f"staged_{name}", rows, defer=True)) for name, rows in staged]
    store.commit()
    return reduce(DataFrame.unionByName, [rows.select(
        F.lit(name).alias("source"), "object_id", "update_ts", "object_value") for name, rows in saved])


# ------------------------------------------------------------ entry points


def _replace(spark: SparkSession, job: str, df: DataFrame) -> DataFrame:
    """Replace a staged snapshot table: write it whole, return it read back."""
    return StateStore(spark, new_state_dir(spark, job)).save(job, df)


def stage_bonus_ranks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The loyalty rank table copied whole into staging."""
    return _replace(spark, "stage_bonus_ranks", Sources(spark, source_dir).bonus_ranks)


def stage_bonus_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """The bonus-account table copied whole into staging."""
    return _replace(spark, "stage_bonus_users", Sources(spark, source_dir).bonus_users)


def stage_couriers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The courier listing deduplicated and staged, replacing the last copy."""
    return _replace(spark, "stage_couriers", staged_couriers(Sources(spark, source_dir).courier_feed))


def stage_outbox(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outbox rows appended by id cursor from a fresh staging table."""
    src = Sources(spark, source_dir)
    store = StateStore(spark, new_state_dir(spark, "stage_outbox"))
    new, last_id = outbox_run(None, src.outbox, OUTBOX_START_ID)
    staged = store.save("outbox", new)
    store.save("cursor", spark.createDataFrame([("outbox_last_id", last_id)],
                                               "workflow_key string, last_id long"))
    return staged


def _stage_documents(spark: SparkSession, source_dir: str, table: str, kind: DocumentKind):
    """A first load: all versions, no batch cap, latest per id."""
    docs = getattr(Sources(spark, source_dir), table)
    store = StateStore(spark, new_state_dir(spark, f"stage_{table}"))
    new, cursor = document_run(None, docs, kind, None, k=None)
    staged = store.save(table, new)
    store.save("cursor", spark.createDataFrame(
        [(f"{kind.name}_last_date", cursor or DOCUMENT_START_TS)],
        "workflow_key string, last_ts timestamp_ntz"))
    return staged


def stage_user_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest user documents as canonical JSON."""
    return _stage_documents(spark, source_dir, "user_docs", USERS)


def stage_restaurant_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest restaurant documents, menus included, as canonical JSON."""
    return _stage_documents(spark, source_dir, "restaurant_docs", RESTAURANTS)


def stage_order_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest order documents as canonical JSON."""
    return _stage_documents(spark, source_dir, "order_docs", ORDERS)


def stage_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every delivery record once, from its earliest-fetched copy."""
    src = Sources(spark, source_dir)
    store = StateStore(spark, new_state_dir(spark, "stage_deliveries"))
    new, cursor = delivery_pull(None, src.delivery_feed, DELIVERY_START_TS)
    staged = store.save("deliveries", new)
    store.save("cursor", spark.createDataFrame([("deliveries_last_date", cursor)],
                                               "workflow_key string, last_ts timestamp_ntz"))
    return staged


def canonical_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every restaurant document version as canonical JSON text."""
    docs = Sources(spark, source_dir).restaurant_docs
    return canonical_versions(docs, RESTAURANTS)


def drop_boundary_overlap(spark: SparkSession, source_dir: str,
                          split: dt.datetime = dt.datetime(2024, 1, 1)) -> DataFrame:
    """Records pulled at or after ``split`` that earlier pulls had not loaded."""
    feed = Sources(spark, source_dir).delivery_feed
    before = F.col("fetched_at") < ts_literal(split)
    return drop_overlap(feed.where(before), feed.where(~before))
