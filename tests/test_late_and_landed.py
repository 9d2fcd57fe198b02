"""Late-committed events, same-time menus, zone-free timestamp text and tables landed as folders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ladle.functions.calendar import calendar_parts, whole_seconds_text
from ladle.plans.model import menu_snapshots


def test_greatest_name_counts_before_null_menus_are_skipped(spark):
    t = dt.datetime(2024, 1, 1)
    item = [("p", "soup", None)]
    docs = spark.createDataFrame(
        [("r", "B", t, None), ("r", "A", t, item), ("s", "A", t, None), ("s", "B", t, item)],
        "_id string, name string, update_ts timestamp_ntz, menu array<struct<_id string, name string, price decimal(14,2)>>")
    assert [r.restaurant_id for r in menu_snapshots(docs).collect()] == ["s"]


def test_timestamp_text_ignores_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    gap = spark.createDataFrame([(dt.datetime(2024, 3, 10, 2, 30, 0, 5),)], "ts timestamp_ntz")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")  # where 02:30 did not exist that day
        row = gap.select(whole_seconds_text(F.col("ts")), calendar_parts(F.col("ts"))["time"]).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(row) == ("2024-03-10 02:30:00", "02:30:00")
