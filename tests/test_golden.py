"""Hand-worked cases for both marts and the product history."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from ladle.plans.ledger import build_ledger, build_payout_audit
from ladle.plans.model import build_dim_products
from ladle.plans.settlement import build_settlement

ORDER_SCHEMA = "order_key string, ts timestamp_ntz, courier_id string, rate int, sum decimal(14,2), tip_sum decimal(14,2)"
T0 = dt.datetime(2024, 3, 5, 12, 0)


def _courier_orders(spark):
    rows = []
    def add(courier, ratings, sums, tips):
        for i, (r, s) in enumerate(zip(ratings, sums)):
            tip = D(tips) if i == 0 else D(0)
            rows.append((f"{courier}-{i}", T0, courier, r, D(str(s)), tip))
    add("c1", [3, 4], [1000, 3000], 100)
    add("c2", [4, 4], [1000, 3000], 20)
    add("c3", [4, 5, 4, 5], [1000, 2000, "2187.50", 3000], 40)
    add("c4", [5] * 9 + [4], [1000] * 9 + [3000], 0)
    add("c5", [4, 5], [1875, 2000], 20)
    return spark.createDataFrame(rows, ORDER_SCHEMA)


def _couriers(spark):
    return spark.createDataFrame([(f"c{i}", f"Courier {i}") for i in range(1, 6)],
                                 "courier_id string, name string")


def test_courier_ledger_golden(spark):
    out = {r["courier_id"]: r for r in build_ledger(_courier_orders(spark), _couriers(spark)).collect()}
    expected = {  # total, fee, payout, reward
        "c1": ("4000", "1000", "250", "345"),
        "c2": ("4000", "1000", "360", "379"),
        "c3": ("8187.50", "2046.875", "765", "803"),
        "c4": ("12000", "3000", "2100", "2100"),
        "c5": ("3875", "968.75", "350", "369"),
    }
    for c, (total, fee, payout, reward) in expected.items():
        r = out[c]
        assert r["orders_total_sum"] == D(total)
        assert r["order_processing_fee"] == D(fee)
        assert r["courier_order_sum"] == D(payout)
        assert r["courier_reward_sum"] == D(reward)
        assert (r["settlement_year"], r["settlement_month"]) == (2024, 3)


def test_courier_ledger_legacy_gap(spark):
    out = {r["courier_id"]: r for r in
           build_ledger(_courier_orders(spark), _couriers(spark), legacy_gap=True).collect()}
    assert out["c3"]["courier_order_sum"] == D("590")
    assert out["c3"]["courier_reward_sum"] == D("628")
    assert out["c5"]["courier_order_sum"] is None
    assert out["c5"]["courier_reward_sum"] is None
    assert out["c1"]["courier_order_sum"] == D("250")


def test_payout_audit_golden(spark):
    out = {r["courier_id"]: r for r in
           build_payout_audit(_courier_orders(spark), _couriers(spark)).collect()}
    # c3 (8% tier): 2000 x 0.08 = 160 falls in the gap; c5: both orders do.
    c3, c5, c1 = out["c3"], out["c5"], out["c1"]
    assert (c3["payout_specified"], c3["payout_legacy_gap"]) == (D("765"), D("590"))
    assert (c3["payout_difference"], c3["orders_unpaid_by_gap"]) == (D("175"), 1)
    assert c3["tier_share"] == D("0.08")
    assert (c5["payout_specified"], c5["payout_legacy_gap"]) == (D("350"), None)
    assert (c5["payout_difference"], c5["orders_unpaid_by_gap"]) == (D("350"), 2)
    assert (c1["payout_difference"], c1["orders_unpaid_by_gap"]) == (D("0"), 0)


def test_ledger_mean_just_below_tier_bound(spark):
    # 89,999 ratings of 5 and 10,001 of 4: the mean is 4.89999, so the 8% tier.
    rows = spark.range(100_000).select(
        F.concat(F.lit("o"), F.col("id").cast("string")).alias("order_key"),
        F.lit(T0).cast("timestamp_ntz").alias("ts"), F.lit("c9").alias("courier_id"),
        F.when(F.col("id") < 89_999, 5).otherwise(4).cast("int").alias("rate"),
        F.lit(D("1000.00")).alias("sum"), F.lit(D("0.00")).alias("tip_sum"))
    r = build_ledger(rows, spark.createDataFrame([("c9", "x")], "courier_id string, name string")).first()
    assert r["courier_order_sum"] == D("100000") * D("175")


def test_ledger_all_ratings_null(spark):
    rows = spark.createDataFrame([("o1", T0, "c1", None, D("500.00"), D("10.00"))], ORDER_SCHEMA)
    r = build_ledger(rows, _couriers(spark)).first()
    assert r["rate_avg"] is None
    assert r["courier_order_sum"] is None and r["courier_reward_sum"] is None
    assert r["courier_tips_sum"] == D("10")


LINE_SCHEMA = ("event_id long, line_no int, order_key string, order_status string, restaurant_id string, "
               "restaurant_active_from timestamp_ntz, restaurant_name string, ts timestamp_ntz, "
               "settlement_date date, total_sum decimal(14,2), bonus_payment decimal(14,2), "
               "bonus_grant decimal(14,2)")


def test_settlement_golden(spark):
    since = dt.datetime(2024, 1, 1)
    def line(eid, n, order, status, ts, total, paid, granted):
        return (eid, n, order, status, "r1", since, "R", ts, ts.date(), D(total), D(paid), D(granted))
    d1 = dt.datetime(2024, 3, 1)
    rows = [
        line(1, 1, "o1", "CLOSED", d1.replace(hour=12), "200", "20", "10"),
        line(1, 2, "o1", "CLOSED", d1.replace(hour=12), "100", "0", "5"),
        line(2, 1, "o2", "CLOSED", d1.replace(hour=23, minute=59, second=59), "400", "50", "0"),
        line(3, 1, "o3", "CANCELLED", d1.replace(hour=13), "999", "0", "0"),
        line(5, 1, "o5", "CLOSED", dt.datetime(2024, 3, 2), "10.01", "0", "0"),
        line(6, 1, "o6", "CLOSED", dt.datetime(2024, 3, 3), "500", "0", "0"),
    ]
    out = {r["settlement_date"]: r for r in
           build_settlement(spark.createDataFrame(rows, LINE_SCHEMA), dt.date(2024, 3, 3)).collect()}
    assert sorted(out) == [dt.date(2024, 3, 1), dt.date(2024, 3, 2)]
    a = out[dt.date(2024, 3, 1)]
    assert (a["orders_count"], a["orders_total_sum"], a["orders_bonus_payment_sum"],
            a["orders_bonus_granted_sum"], a["order_processing_fee"], a["restaurant_reward_sum"]) == \
        (2, D("700"), D("70"), D("15"), D("175"), D("455"))
    b = out[dt.date(2024, 3, 2)]
    assert (b["orders_count"], b["order_processing_fee"], b["restaurant_reward_sum"]) == \
        (1, D("2.5025"), D("7.5075"))


DOC_SCHEMA = "_id string, name string, update_ts timestamp_ntz, menu array<struct<_id:string,name:string,price:decimal(14,2)>>"
T1, T2, T3 = (dt.datetime(2024, 1, d) for d in (1, 2, 3))
OPEN = dt.datetime(2099, 12, 31)


def _menus(spark):
    def menu(items):
        return [(p, p.upper(), D(str(price))) for p, price in items]
    return spark.createDataFrame([
        ("r1", "R", T1, menu([("p1", 100), ("p2", 50)])),
        ("r1", "R", T2, menu([("p1", 120), ("p3", 30)])),
        ("r1", "R", T3, menu([("p1", 120), ("p2", 50), ("p3", 30)])),
    ], DOC_SCHEMA)


EXPECTED_MENU = {("p1", D("100"), T1, T2), ("p1", D("120"), T2, OPEN), ("p2", D("50"), T1, T2),
                 ("p2", D("50"), T3, OPEN), ("p3", D("30"), T2, OPEN)}


def _history_rows(df):
    return {(r["product_id"], r["product_price"], r["active_from"], r["active_to"]) for r in df.collect()}


def test_menu_history_one_batch(spark):
    assert _history_rows(build_dim_products(_menus(spark))) == EXPECTED_MENU


def test_menu_history_three_batches_and_replay(spark):
    docs = _menus(spark)
    dim = None
    for t in (T1, T2, T3, T3):  # the last batch is replayed
        dim = build_dim_products(docs.where(F.col("update_ts") == F.lit(t)), dim)
        dim = spark.createDataFrame(dim.collect(), dim.schema)
    assert _history_rows(dim) == EXPECTED_MENU
    ids = [r["id"] for r in dim.collect()]
    assert len(ids) == len(set(ids))
