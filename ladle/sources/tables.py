"""Reading the raw source tables.

Each source lands as one Parquet table per name under a folder.  Reads are
lazy; Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SOURCE_TABLES = ("bonus_ranks", "bonus_users", "outbox", "user_docs", "restaurant_docs",
                 "order_docs", "courier_feed", "delivery_feed")


MONEY = "decimal(14,2)"

# Declared schemas of the landed sources.  Reading with a declared schema
# skips footer inference (a job per table) and fails loudly on drift.
SOURCE_SCHEMAS = {
    "bonus_ranks": f"id int, name string, bonus_percent decimal(5,4), min_payment_threshold {MONEY}",
    "bonus_users": "id bigint, order_user_id string",
    "outbox": "id bigint, event_ts timestamp_ntz, event_type string, event_value string",
    "user_docs": ("_id string, name string, login string, registration_ts timestamp_ntz, "
                  "update_ts timestamp_ntz"),
    "restaurant_docs": (f"_id string, name string, update_ts timestamp_ntz, "
                        f"menu array<struct<_id: string, name: string, price: {MONEY}>>"),
    "order_docs": (f"_id string, date timestamp_ntz, update_ts timestamp_ntz, final_status string, "
                   f"user struct<id: string, name: string>, restaurant struct<id: string>, "
                   f"order_items array<struct<id: string, name: string, price: {MONEY}, quantity: int>>, "
                   f"cost {MONEY}, payment {MONEY}, bonus_payment {MONEY}, bonus_grant {MONEY}, "
                   f"statuses array<struct<status: string, dttm: timestamp_ntz>>"),
    "courier_feed": "_id string, name string",
    "delivery_feed": (f"order_id string, order_ts timestamp_ntz, delivery_id string, courier_id string, "
                      f"address string, delivery_ts timestamp_ntz, rate int, sum {MONEY}, "
                      f"tip_sum {MONEY}, fetched_at timestamp_ntz"),
}


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    reader = spark.read
    if name in SOURCE_SCHEMAS:
        reader = reader.schema(SOURCE_SCHEMAS[name])
    return reader.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


class Sources:
    """The raw tables of one source folder, read on first use."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SOURCE_TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_source(self.spark, self.source_dir, name)
        return self._cache[name]

    def override(self, **tables: DataFrame) -> "Sources":
        """A copy in which some tables are replaced (by a filtered view, say)."""
        copy = Sources(self.spark, self.source_dir)
        copy._cache = {**self._cache, **tables}
        return copy

    def seen_before(self, cutoff) -> "Sources":
        """The sources as a run at ``cutoff`` saw them: document versions with
        update_ts before it, outbox rows with event_ts before it and delivery
        records fetched before it.  Ranks, accounts and couriers are snapshots."""
        from ladle.functions.calendar import ts_literal
        from pyspark.sql import functions as F
        c = ts_literal(cutoff)
        return self.override(
            user_docs=self.user_docs.where(F.col("update_ts") < c),
            restaurant_docs=self.restaurant_docs.where(F.col("update_ts") < c),
            order_docs=self.order_docs.where(F.col("update_ts") < c),
            outbox=self.outbox.where(F.col("event_ts") < c),
            delivery_feed=self.delivery_feed.where(F.col("fetched_at") < c),
        )
