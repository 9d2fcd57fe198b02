"""Multi-run jobs: refreshes against full rebuilds, replays against one load,
and the one-pass daily fact replay against an actual day-by-day loop."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F
from ladle.plans import ledger, settlement
from ladle.plans.model import Model
from ladle.sources.tables import SOURCE_SCHEMAS, Sources


def _same(a, b, drop=()):
    a, b = a.drop(*drop), b.drop(*drop)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_settlement_refresh_equals_full_build(spark, sf0001):
    refreshed = settlement.settlement_refresh(spark, sf0001)
    assert _same(refreshed, settlement.settlement_report(spark, sf0001))


def test_additive_refresh_keeps_old_days(spark, sf0001):
    merged = settlement.settlement_additive_refresh(spark, sf0001)
    full = settlement.settlement_report(spark, sf0001)
    later = F.col("settlement_date") >= F.lit(dt.date(2024, 4, 1))
    assert _same(merged.where(later), full.where(later))


def test_additive_report_refuses_added_days_in_any_session(spark):
    """Made-up orders of two days, added in windows by sessions that share only the folder."""
    lines = Model(Sources(spark, _made_up_sources(spark))).sales_lines
    folder, day = tempfile.mkdtemp(prefix="ladle-additive-"), lambda d: dt.date(2024, 1, d)
    open_report = lambda: settlement.AdditiveReport(spark, folder)
    assert open_report().cursor() is None
    first = open_report().add(lines, None, day(3))
    assert _same(first, settlement.build_settlement(lines, day(3)))
    for since, until in ((None, day(2)), (day(2), day(9)), (None, day(20)), (day(2), day(3))):
        with pytest.raises(settlement.OverlappingWindow):
            open_report().add(lines, since, until)
    with pytest.raises(ValueError):
        open_report().add(lines, day(9), day(9))
    assert open_report().cursor() == day(3)
    whole = open_report().add(lines, day(3), day(20))
    assert _same(whole, settlement.build_settlement(lines, day(20))) and open_report().cursor() == day(20)


def test_ledger_refresh_replaces_window_and_is_idempotent(spark, sf0001):
    out = ledger.courier_ledger_refresh(spark, sf0001)
    full = ledger.courier_ledger(spark, sf0001)
    window = (F.col("settlement_year") * 12 + F.col("settlement_month")) >= 2024 * 12 + 5
    assert _same(out.where(window), full.where(window))
    m = Model(Sources(spark, sf0001))
    again = ledger.refresh_ledger(out, m.courier_orders, m.couriers, dt.date(2024, 6, 20))
    assert _same(again, out)


def _write(spark, folder, name, rows):
    spark.createDataFrame(rows, SOURCE_SCHEMAS[name]).coalesce(1).write.parquet(
        os.path.join(folder, name + ".parquet"))


def _made_up_sources(spark) -> str:
    """A made-up shop: one restaurant, two users, orders that close days after
    their bonus event, one order that never closes."""
    folder = tempfile.mkdtemp(prefix="ladle-src-")
    t = lambda d, h=12: dt.datetime(2024, 1, d, h)
    menu = [("p1", "Soup", D("100.00")), ("p2", "Tea", D("20.00"))]
    _write(spark, folder, "restaurant_docs", [("r1", "Cafe", t(1, 0), menu)])
    _write(spark, folder, "user_docs", [("u1", "Ann", "ann", t(1, 0), t(1, 0)),
                                        ("u2", "Bob", "bob", t(3, 0), t(3, 0))])
    _write(spark, folder, "bonus_users", [(1, "u1"), (2, "u2")])
    _write(spark, folder, "bonus_ranks", [(1, "Bronze", D("0.0100"), D("0.00"))])
    _write(spark, folder, "courier_feed", [("c1", "Cat")])
    _write(spark, folder, "delivery_feed", [])
    def order(oid, user, placed, status, updated):
        return (oid, placed, updated, status, (user, "x"), ("r1",), [], D("120.00"), D("120.00"),
                D("0.00"), D("6.00"), [])
    _write(spark, folder, "order_docs", [
        order("o1", "u1", t(2), "OPEN", t(2)), order("o1", "u1", t(2), "CLOSED", t(4)),
        order("o2", "u2", t(2), "CLOSED", t(2, 13)),   # its user arrives on day 3
        order("o3", "u1", t(3), "OPEN", t(3)),         # never closes
        order("o4", "u1", t(5), "CLOSED", t(5)),
    ])
    def event(eid, day, user, oid, placed):
        payload = ('{"user_id": %d, "order_id": "%s", "order_date": "%s", "product_payments": '
                   '[{"product_id": "p1", "product_name": "Soup", "price": 100, "quantity": 1, '
                   '"product_cost": 100, "bonus_payment": 0, "bonus_grant": 5}, '
                   '{"product_id": "p2", "product_name": "Tea", "price": 20, "quantity": 1, '
                   '"product_cost": 20, "bonus_payment": 0, "bonus_grant": 1}]}') % (
            user, oid, placed.strftime("%Y-%m-%d %H:%M:%S"))
        return (eid, t(day, 14), "bonus_transaction", payload)
    _write(spark, folder, "outbox", [event(10, 2, 1, "o1", t(2)), event(11, 2, 2, "o2", t(2)),
                                     event(12, 3, 1, "o3", t(3)), event(13, 5, 1, "o4", t(5))])
    return folder


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_settlement_window_log_accounts_for_the_refresh(spark, folder):
    src = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    prior, today = dt.date(2024, 4, 1), settlement.DEFAULT_TODAY
    log = settlement.settlement_window_log(spark, src, prior, today)
    refreshed = settlement.settlement_refresh(spark, src, prior, today)
    seen = settlement._seen_by_settlement(Sources(spark, src), prior)
    stored = settlement.build_settlement(Model(seen).sales_lines, prior)
    totals = log.agg(F.sum("rows_replaced"), F.sum("rows_written"),
                     F.sum("total_replaced"), F.sum("total_written")).first()
    rep, wri, trep, twri = (x or 0 for x in totals)
    assert stored.count() - rep + wri == refreshed.count()
    def total(df):
        return df.agg(F.sum("orders_total_sum")).first()[0] or 0
    assert total(stored) - trep + twri == total(refreshed)
    rows = log.collect()
    assert rows and all(r["closed_since_cursor"] or r["touched_by_late_data"] for r in rows)
    assert all(r["settlement_date"] < today for r in rows)
    assert len({r["settlement_date"] for r in rows}) == len(rows)
