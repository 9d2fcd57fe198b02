"""Month-end payouts to restaurants and couriers, from both marts.

A run pays each restaurant what its settlement has come to since it was last
paid, so a sale that arrives late is paid by the next run and a sale withdrawn is
taken back.  It pays each courier the reward of the month before the run; a month
once paid stays as it is.

Payments are stored a run at a time, in files that follow one another in payee
order, as a bank's upload or a merge with its answer wants them.  A run that is
repeated finds its payments stored and adds none.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ladle.functions.calendar import date_literal, midnight
from ladle.functions.money import amount
from ladle.operators.incremental import previous_month_start
from ladle.operators.latest import ORDER_VERSION_RANK
from ladle.operators.store import StateStore
from ladle.plans.ledger import build_ledger, orders_at_closing
from ladle.plans.model import Model
from ladle.plans.settlement_book import SettlementBook, listed_products
from ladle.session import new_state_dir
from ladle.sources.tables import Sources

PAYEE = ["payee_type", "payee_id"]


class PayoutRuns:
    """The payments and the settlement behind them, under one state folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.store = StateStore(spark, f"{root}/payments")
        self.book = SettlementBook(spark, f"{root}/settlement")

    def payments(self) -> DataFrame | None:
        """All payments made: run_date, payee_type, payee_id, amount."""
        return self.store.get_all(self.store.names())

    def restaurants(self) -> DataFrame:
        """What each restaurant's settlement exceeds its payments by."""
        owed = self.book.report().select(F.col("restaurant_id").alias("payee_id"),
                                         F.col("restaurant_reward_sum").alias("amount"))
        paid = self.payments()
        if paid is not None:
            owed = owed.unionByName(paid.where("payee_type = 'restaurant'").select(
                "payee_id", (-F.col("amount")).alias("amount")))
        return owed.groupBy("payee_id").agg(F.sum("amount").alias("amount"))

    def run(self, seen: Sources, arrived: Sources, day: dt.date, closed: DataFrame | None = None,
            listed: DataFrame | None = None) -> None:
        """Make the payments of ``day``, the first of a month.  ``seen`` has all rows that
        arrived before it, ``arrived`` those since the last run.  ``closed`` may supply the
        ledger of :func:`closed_months`, so that ``seen`` is not read, and ``listed`` the products
        on open menus."""
        name = f"paid-{day}"
        if name in self.store.names():
            return
        self.book.refresh(arrived, day, listed)
        month = previous_month_start(day)
        if closed is None:
            m = Model(seen)
            closed = build_ledger(m.courier_orders.where((F.col("ts") >= midnight(date_literal(month)))
                                                         & (F.col("ts") < midnight(date_literal(day)))), m.couriers)
        couriers = closed.where((F.col("settlement_year") == month.year) & (F.col("settlement_month") == month.month)).select(
            F.col("courier_id").alias("payee_id"), F.col("courier_reward_sum").alias("amount"))
        payments = self.restaurants().withColumn("payee_type", F.lit("restaurant")).unionByName(
            couriers.withColumn("payee_type", F.lit("courier")))
        due = payments.where("amount != 0").select(date_literal(day).alias("run_date"), *PAYEE,
                                                   amount(F.col("amount")).alias("amount"))
        self.store.save(name, due.repartitionByRange(*PAYEE).sortWithinPartitions(*PAYEE))


def _next_month(ts: str) -> Column:
    return F.add_months(F.trunc(F.to_date(ts), "month"), 1)


def closed_months(src: Sources, first: dt.date, last: dt.date) -> DataFrame:
    """The courier ledger of each month before a run, as the runs on the first of every
    month from ``first`` to ``last`` see it: one pass over orders and deliveries for all runs."""
    seen_on = lambda ts: F.greatest(_next_month(ts), date_literal(first))
    closing = F.when(_next_month("ts").between(date_literal(first), date_literal(last)), _next_month("ts"))
    known = [docs.select(F.col("_id").alias(key)).distinct().withColumn("seen_on", date_literal(first))
             for docs, key in ((src.user_docs, "user_id"), (src.restaurant_docs, "restaurant_id"))]
    return build_ledger(orders_at_closing(src, seen_on, closing, *known), Model(src).couriers)


def monthly_payout_run(spark: SparkSession, source_dir: str, first: dt.date = dt.date(2023, 8, 1),
                       last: dt.date = dt.date(2024, 7, 1)) -> DataFrame:
    """The payments of a run on the first of every month, each seeing only what had arrived."""
    src, root = Sources(spark, source_dir), new_state_dir(spark, "payouts")
    runs, day = PayoutRuns(spark, root), first
    closed, listed = runs.store.keep(closed_months(src, first, last)), runs.store.keep(listed_products(src))
    src = src.override(user_docs=runs.store.keep(src.user_docs.select("_id").distinct()))
    # Arrivals are stored by run once, so that a run reads no others.
    order_fields = dict.fromkeys(["_id", *[c.split(".")[0] for c in ORDER_VERSION_RANK]])
    arrivals = {"order_docs": (src.order_docs.select(*order_fields), "update_ts"), "outbox": (src.outbox, "event_ts")}
    for name, (rows, ts) in arrivals.items():
        run_day = F.greatest(_next_month(ts), date_literal(first))
        rows.withColumn("run_day", run_day.cast("string")).where(run_day <= date_literal(last)).write.partitionBy(
            "run_day").option("compression", "zstd").parquet(f"{root}/{name}")
    while day <= last:
        arrived = src.override(**{
            name: spark.read.schema(rows.withColumn("run_day", F.lit("")).schema).parquet(f"{root}/{name}").where(
                F.col("run_day") == str(day)).drop("run_day") for name, (rows, _) in arrivals.items()})
        runs.run(src, arrived, day, closed, listed)
        day = (day.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return runs.payments()
