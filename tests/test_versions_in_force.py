"""Hand-worked cases of which version counts: made-up orders, ranks and users."""

from __future__ import annotations

import datetime as dt
from ladle.plans.model import build_dim_users, version_at
from ladle.schemas import OPEN_END

T = lambda day: dt.datetime(2024, 1, day)


def test_an_order_without_a_time_takes_the_open_restaurant_version(spark):
    versions = spark.createDataFrame(
        [("r", "Old", T(3), T(5)), ("r", "New", T(5), OPEN_END)],
        "restaurant_id string, restaurant_name string, active_from timestamp_ntz, active_to timestamp_ntz")
    orders = spark.createDataFrame([("early", "r", T(1)), ("then", "r", T(4)), ("now", "r", T(9)), ("never", "r", None)],
                                   "order_key string, restaurant_id string, ts timestamp_ntz")
    made = {r.order_key: r.restaurant_active_from for r in version_at(orders, versions).collect()}
    assert made == {"early": T(3), "then": T(3), "now": T(5), "never": T(5)}


def test_an_old_run_does_not_restore_an_old_name(spark):
    docs = lambda name, day: spark.createDataFrame(
        [("u", name, "login", T(1), T(day))],
        "_id string, name string, login string, registration_ts timestamp_ntz, update_ts timestamp_ntz")
    dim = build_dim_users(docs("Ann", 1))
    for name, day in (("Anna", 2), ("Ann", 1)):
        dim = build_dim_users(docs(name, day), dim)
    assert [(r.id, r.user_name) for r in dim.collect()] == [(1, "Anna")]
