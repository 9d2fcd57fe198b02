"""Load cursors, change batches and the time windows of incremental runs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from ladle.functions.calendar import date_literal, midnight, ts_literal
from ladle.operators.incremental import (bounded_batch, changed_since as _since,
                                         closed_days, from_previous_month, number_batches)
from ladle.operators.latest import latest_order_versions
from ladle.schemas import (BONUS_TRANSACTION, DELIVERY_START_TS, DOCUMENT_BATCH_ROWS,
                           DOCUMENT_START_TS, OUTBOX_START_ID)
from ladle.sources.tables import Sources

CURSOR_SCHEMA = "workflow_key string, last_id bigint, last_ts timestamp_ntz"


def source_marks(src: Sources) -> DataFrame:
    """High-water mark of each source table (one aggregate per table)."""
    def ts_mark(name, table, col):
        return table.agg(F.max(col).alias("last_ts")).select(
            F.lit(name).alias("source"), F.lit(None).cast("bigint").alias("last_id"), "last_ts")
    outbox = src.outbox.agg(F.max("id").cast("bigint").alias("last_id")).select(
        F.lit("outbox").alias("source"), "last_id",
        F.lit(None).cast("timestamp_ntz").alias("last_ts"))
    return (outbox.unionByName(ts_mark("user_docs", src.user_docs, "update_ts"))
            .unionByName(ts_mark("restaurant_docs", src.restaurant_docs, "update_ts"))
            .unionByName(ts_mark("order_docs", src.order_docs, "update_ts"))
            .unionByName(ts_mark("delivery_feed", src.delivery_feed, "order_ts")))


def next_cursors(src: Sources) -> DataFrame:
    """Each staging consumer's cursor after processing the given sources from
    first-run defaults; an empty batch keeps its default."""
    def ts_cursor(key, table, col, default):
        return table.agg(F.max(col).alias("m")).select(
            F.lit(key).alias("workflow_key"), F.lit(None).cast("bigint").alias("last_id"),
            F.coalesce("m", ts_literal(default)).alias("last_ts"))
    outbox = src.outbox.agg(F.max("id").alias("m")).select(
        F.lit("outbox_last_id").alias("workflow_key"),
        F.coalesce(F.col("m"), F.lit(OUTBOX_START_ID)).cast("bigint").alias("last_id"),
        F.lit(None).cast("timestamp_ntz").alias("last_ts"))
    return (outbox.unionByName(ts_cursor("users_last_date", src.user_docs, "update_ts", DOCUMENT_START_TS))
            .unionByName(ts_cursor("restaurants_last_date", src.restaurant_docs, "update_ts",
                                   DOCUMENT_START_TS))
            .unionByName(ts_cursor("orders_last_date", src.order_docs, "update_ts", DOCUMENT_START_TS))
            .unionByName(ts_cursor("deliveries_last_date", src.delivery_feed, "order_ts",
                                   DELIVERY_START_TS)))


def advance(stored: DataFrame, proposed: DataFrame) -> DataFrame:
    """Merge proposed cursors into stored ones; a cursor never moves backwards."""
    s = stored.alias("s")
    p = proposed.alias("p")
    j = s.join(p, "workflow_key", "full_outer")
    return j.select("workflow_key",
                    F.greatest(F.col("s.last_id"), F.col("p.last_id")).alias("last_id"),
                    F.greatest(F.col("s.last_ts"), F.col("p.last_ts")).alias("last_ts"))


def frontier(src: Sources, today: dt.date) -> DataFrame:
    """The settlement report's next cursor: the greatest upstream load cursor,
    capped at today's midnight."""
    marks = (src.user_docs.select(F.max("update_ts").alias("m"))
             .unionByName(src.restaurant_docs.select(F.max("update_ts").alias("m")))
             .unionByName(src.order_docs.select(F.max("update_ts").alias("m")))
             .unionByName(src.outbox.where(F.col("event_type") == F.lit(BONUS_TRANSACTION))
                          .select(F.max("event_ts").alias("m"))))
    return marks.agg(F.least(F.max("m"), midnight(date_literal(today))).alias("frontier"))


# ------------------------------------------------------------ entry points


def changed_since(spark: SparkSession, source_dir: str,
                  cursor: dt.datetime | None = dt.datetime(2024, 6, 1)) -> DataFrame:
    """Order document versions changed strictly after the cursor."""
    return _since(Sources(spark, source_dir).order_docs, "update_ts", cursor)


def bounded_change_batch(spark: SparkSession, source_dir: str,
                         cursor: dt.datetime | None = dt.datetime(2024, 3, 1),
                         k: int = DOCUMENT_BATCH_ROWS) -> DataFrame:
    """The k oldest order versions after the cursor, extended through ties."""
    docs = Sources(spark, source_dir).order_docs
    return bounded_batch(docs, "update_ts", cursor, k).select("_id", "update_ts", "final_status")


def document_batches(spark: SparkSession, source_dir: str,
                     k: int = DOCUMENT_BATCH_ROWS) -> DataFrame:
    """Every order version tagged with the bounded batch that drains it."""
    docs = Sources(spark, source_dir).order_docs.select("_id", "update_ts", "final_status")
    return number_batches(docs, "update_ts", k)


def high_water_mark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Greatest outbox id and greatest change time of each source."""
    return source_marks(Sources(spark, source_dir))


def advance_cursors(spark: SparkSession, source_dir: str,
                    split: dt.datetime = dt.datetime(2024, 1, 1)) -> DataFrame:
    """Cursors after one run from defaults over the rows that arrived before ``split``."""
    src = Sources(spark, source_dir)
    s = ts_literal(split)
    seen = src.override(outbox=src.outbox.where(F.col("event_ts") < s),
                        user_docs=src.user_docs.where(F.col("update_ts") < s),
                        restaurant_docs=src.restaurant_docs.where(F.col("update_ts") < s),
                        order_docs=src.order_docs.where(F.col("update_ts") < s),
                        delivery_feed=src.delivery_feed.where(F.col("fetched_at") < s))
    return next_cursors(seen)


def report_frontier(spark: SparkSession, source_dir: str,
                    today: dt.date = dt.date(2024, 7, 1)) -> DataFrame:
    """The settlement report's next cursor."""
    return frontier(Sources(spark, source_dir), today)


def closed_days_window(spark: SparkSession, source_dir: str,
                       since: dt.datetime = dt.datetime(2024, 6, 1),
                       today: dt.date = dt.date(2024, 6, 15)) -> DataFrame:
    """Orders placed since the cursor and before the running day."""
    latest = latest_order_versions(Sources(spark, source_dir).order_docs,
                                   keep=["date", "final_status"])
    return latest.where(closed_days(F.col("date"), since, today)).select(
        "_id", "date", "final_status")


def trailing_months_window(spark: SparkSession, source_dir: str,
                           today: dt.date = dt.date(2024, 1, 15)) -> DataFrame:
    """Orders from the calendar month before today's month onward."""
    latest = latest_order_versions(Sources(spark, source_dir).order_docs, keep=["date"])
    y, m = F.year("date").cast("int"), F.month("date").cast("int")
    return latest.select("_id", "date", y.alias("settlement_year"), m.alias("settlement_month")) \
        .where(from_previous_month(F.col("settlement_year"), F.col("settlement_month"), today))
