"""Laws of the incremental operators: splits into runs, replays, bounded batches."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ladle.operators.incremental import bounded_batch, number_batches
from ladle.operators.keys import assign_keys
from ladle.plans.model import build_dim_restaurants, build_dim_users, staged_deliveries
from ladle.plans.staging import ORDERS, USERS, delivery_pull, document_run, outbox_run
from ladle.sources.tables import read_source


def _freeze(spark, df):
    return spark.createDataFrame(df.collect(), df.schema)


def _rows(df, drop=("id",)):
    return sorted(tuple(r) for r in df.drop(*[c for c in drop if c in df.columns]).collect())


def test_bounded_batch_extends_through_ties(spark):
    t = [dt.datetime(2024, 1, d) for d in (1, 2, 2, 3)]
    df = spark.createDataFrame([(f"d{i}", ts) for i, ts in enumerate(t)], "_id string, update_ts timestamp_ntz")
    first = bounded_batch(df, "update_ts", None, 2)
    assert first.count() == 3
    top = first.agg(F.max("update_ts")).first()[0]
    assert bounded_batch(df, "update_ts", top, 2).count() == 1
    tagged = number_batches(df, "update_ts", 2)
    assert sorted(r["batch_no"] for r in tagged.collect()) == [1, 1, 1, 2]


@pytest.mark.parametrize("k", [1, 7, 1000])
def test_batches_equal_a_loader_that_drains_one_at_a_time(spark, k):
    dice = random.Random(k)
    times = [dt.datetime(2024, 1, 1) + dt.timedelta(microseconds=dice.choice([1, 60]) * dice.randrange(40)) for _ in range(300)]
    df = spark.createDataFrame(list(enumerate(times)) + [(300, None)], "_id int, update_ts timestamp_ntz")
    left, expected, batch = sorted(times), {300: None}, 0
    while left:
        batch, last = batch + 1, left[:k][-1]
        expected |= {i: batch for i, t in enumerate(times) if left[0] <= t <= last}
        left = [t for t in left if t > last]
    assert {r._id: r.batch_no for r in number_batches(df, "update_ts", k).collect()} == expected
    assert number_batches(df.limit(0), "update_ts", k).count() == 0


def test_assign_keys_keeps_ids_and_grows(spark):
    first = spark.createDataFrame([("b",), ("d",)], "k string")
    ids1 = assign_keys(first, None, ["k"])
    ids1 = _freeze(spark, ids1)
    everyone = spark.createDataFrame([("a",), ("b",), ("c",), ("d",), ("e",)], "k string")
    ids2 = {r["k"]: r["id"] for r in assign_keys(everyone, ids1, ["k"]).collect()}
    old = {r["k"]: r["id"] for r in ids1.collect()}
    assert all(ids2[k] == v for k, v in old.items())
    assert min(ids2[k] for k in "ace") > max(old.values())
    assert len(set(ids2.values())) == 5


def test_user_dimension_runs_equal_one_load(spark, sf001):
    docs = read_source(spark, sf001, "user_docs")
    whole = build_dim_users(docs)
    split = dt.datetime(2024, 1, 1)
    dim = _freeze(spark, build_dim_users(docs.where(F.col("update_ts") < split)))
    dim = build_dim_users(docs.where(F.col("update_ts") >= split), dim)
    assert _rows(dim) == _rows(whole)
    ids = [r["id"] for r in dim.collect()]
    assert len(ids) == len(set(ids))


def test_restaurant_history_runs_equal_one_load(spark, sf001):
    docs = read_source(spark, sf001, "restaurant_docs")
    whole = build_dim_restaurants(docs)
    dim = None
    for lo, hi in ((dt.datetime(2000, 1, 1), dt.datetime(2023, 9, 1)),
                   (dt.datetime(2023, 9, 1), dt.datetime(2024, 3, 1)),
                   (dt.datetime(2024, 3, 1), dt.datetime(2030, 1, 1))):
        batch = docs.where((F.col("update_ts") >= lo) & (F.col("update_ts") < hi))
        dim = _freeze(spark, build_dim_restaurants(batch, dim))
    dim = _freeze(spark, build_dim_restaurants(docs.where(F.col("update_ts") >= dt.datetime(2024, 3, 1)), dim))
    assert _rows(dim) == _rows(whole)
    opened = {}
    for r in dim.collect():
        opened.setdefault(r["restaurant_id"], []).append((r["active_from"], r["active_to"]))
    for versions in opened.values():
        versions.sort()
        assert sum(1 for _, to in versions if to == dt.datetime(2099, 12, 31)) == 1
        assert all(a[1] == b[0] for a, b in zip(versions, versions[1:]))


def test_outbox_runs_and_replay(spark, sf001):
    outbox = read_source(spark, sf001, "outbox")
    ids = sorted(r["id"] for r in outbox.select("id").collect())
    mid = ids[len(ids) // 2]
    staged, cursor = outbox_run(None, outbox.where(F.col("id") <= mid), -1)
    staged = _freeze(spark, staged)
    assert cursor == mid
    again, same_cursor = outbox_run(staged, outbox.where(F.col("id") <= mid), -1)
    assert again.count() == 0 and same_cursor == mid
    rest, last = outbox_run(staged, outbox, cursor)
    assert staged.count() + rest.count() == outbox.count() and last == ids[-1]


def test_document_runs_equal_one_load(spark, sf001):
    docs = read_source(spark, sf001, "order_docs")
    whole, _ = document_run(None, docs, ORDERS, None, k=None)
    staged, cursor = None, None
    while True:
        staged, new_cursor = document_run(staged, docs, ORDERS, cursor, k=1000)
        staged = _freeze(spark, staged)
        if new_cursor == cursor:
            break
        cursor = new_cursor
    assert _rows(staged) == _rows(whole)


def test_delivery_pulls_equal_one_load(spark, sf001):
    feed = read_source(spark, sf001, "delivery_feed")
    whole = staged_deliveries(feed)
    cut = [dt.datetime(2023, 10, 1), dt.datetime(2024, 2, 1)]
    staged, cursor = None, dt.datetime(2022, 1, 1)
    bounds = [None] + cut + [None]
    for lo, hi in zip(bounds, bounds[1:]):
        pull = feed
        if lo is not None:
            pull = pull.where(F.col("fetched_at") >= lo)
        if hi is not None:
            pull = pull.where(F.col("fetched_at") < hi)
        new, cursor = delivery_pull(staged, pull, cursor)
        staged = _freeze(spark, new if staged is None else staged.unionByName(new))
    assert _rows(staged) == _rows(whole)
