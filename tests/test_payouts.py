"""Month-end payouts: against the marts run by run, in payee order, and repeated."""

from __future__ import annotations

import datetime as dt
import glob
import tempfile
from collections import defaultdict
from decimal import Decimal as D

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from ladle.plans.ledger import build_ledger
from ladle.plans.model import Model
from ladle.plans.payouts import PayoutRuns, monthly_payout_run
from ladle.plans.settlement import build_settlement
from ladle.sources.tables import Sources
from tests.test_multirun import _made_up_sources


def test_payments_follow_from_the_marts_of_each_run(spark, sf0001):
    first, last = dt.date(2023, 10, 1), dt.date(2023, 12, 1)
    rows = monthly_payout_run(spark, sf0001, first, last).collect()
    made = {(r.run_date, r.payee_type, r.payee_id): r.amount for r in rows}
    assert len(made) == len(rows)
    src, paid, expected = Sources(spark, sf0001), defaultdict(D), {}
    for day in (first, dt.date(2023, 11, 1), last):
        m, owed = Model(src.seen_before(dt.datetime.combine(day, dt.time())).override(
            user_docs=src.user_docs, restaurant_docs=src.restaurant_docs)), defaultdict(D)
        for r in build_settlement(m.sales_lines, day).collect():
            owed[r.restaurant_id] += r.restaurant_reward_sum or 0
        for payee in owed.keys() | paid.keys():
            expected[day, "restaurant", payee] = owed[payee] - paid[payee]
            paid[payee] = owed[payee]
        month = (day - dt.timedelta(days=1)).month
        for r in build_ledger(m.courier_orders, m.couriers).where(
                (F.col("settlement_month") == month) & (F.col("settlement_year") == day.year)).collect():
            expected[day, "courier", r.courier_id] = r.courier_reward_sum or 0
    assert made == {k: v for k, v in expected.items() if v}


def test_a_repeated_run_pays_nothing_and_files_are_in_payee_order(spark):
    src = Sources(spark, _made_up_sources(spark))  # made-up shops and orders
    root, nothing = tempfile.mkdtemp(prefix="ladle-pay-"), src.override(
        order_docs=src.order_docs.limit(0), outbox=src.outbox.limit(0))
    PayoutRuns(spark, root).run(src, src, dt.date(2024, 2, 1))
    first = PayoutRuns(spark, root).payments().collect()
    assert [(r.payee_type, r.payee_id, r.amount) for r in first] == [("restaurant", "r1", D("270.0000"))]
    for day in (dt.date(2024, 2, 1), dt.date(2024, 3, 1)):
        PayoutRuns(spark, root).run(src, nothing, day)
    assert PayoutRuns(spark, root).payments().collect() == first


def test_payment_files_follow_one_another_in_payee_order(spark, sf001):
    src, root = Sources(spark, sf001), tempfile.mkdtemp(prefix="ladle-pay-")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        PayoutRuns(spark, root).run(src, src, dt.date(2024, 6, 1))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    files = sorted(glob.glob(f"{root}/payments/paid-*/*/part-*.parquet"))
    payees = [(r["payee_type"], r["payee_id"]) for f in files for r in pq.read_table(f).to_pylist()]
    assert len(files) > 1 and len(payees) > 20 and payees == sorted(payees)


def test_a_run_reads_only_what_arrived_since_the_last(spark, monkeypatch):
    """Made-up orders and events of January, which the run of February takes."""
    read, plan = {}, lambda rows: rows._jdf.queryExecution().executedPlan().toString()
    monkeypatch.setattr(PayoutRuns, "run", lambda _, seen, arrived, day, *shared: read.update(
        {day.month: [(t.count(), "PartitionFilters: [isnotnull(run_day" in plan(t)) for t in (arrived.outbox, arrived.order_docs)]}))
    monkeypatch.setattr(PayoutRuns, "payments", lambda _: None)
    monthly_payout_run(spark, _made_up_sources(spark), dt.date(2024, 1, 1), dt.date(2024, 3, 1))
    assert read == {1: [(0, True)] * 2, 2: [(4, True), (5, True)], 3: [(0, True)] * 2}
