"""The monthly courier payout ledger and the delivery reports beside it.

A courier's payout for an order depends on the courier's mean rating over
the whole month, which is only known after aggregating.  Instead of joining
the monthly mean back onto every order, the ledger sums each order's payout
under every tier in the same aggregation and picks the tier's sum afterwards:
one shuffle, combined map-side, so a courier holding a large share of all
orders never lands whole in one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from ladle.functions.calendar import micros_between, minutes_between
from ladle.functions.money import (amount, courier_reward, pick_tier, processing_fee,
                                   tier_index, tier_payout, tier_share)
from ladle.operators.incremental import from_previous_month, previous_month_start
from ladle.operators.latest import latest_order_headers, latest_per_key
from ladle.operators.merge import replace_window
from ladle.operators.store import StateStore
from ladle.plans.model import Model, staged_deliveries
from ladle.schemas import AMOUNT, FINAL_STATUSES, PAYOUT_TIERS
from ladle.session import new_state_dir
from ladle.sources.tables import Sources

LEDGER_COLUMNS = ["courier_id", "courier_name", "settlement_year", "settlement_month",
                  "orders_count", "orders_total_sum", "rate_avg", "order_processing_fee",
                  "courier_order_sum", "courier_tips_sum", "courier_reward_sum"]
PERIOD = ["courier_id", "settlement_year", "settlement_month"]


def _periodised(courier_orders: DataFrame) -> DataFrame:
    return courier_orders.select(
        "order_key", "courier_id", F.year("ts").cast("int").alias("settlement_year"),
        F.month("ts").cast("int").alias("settlement_month"), "rate", "sum", "tip_sum")


def build_ledger(courier_orders: DataFrame, couriers: DataFrame,
                 legacy_gap: bool = False, tiers=PAYOUT_TIERS) -> DataFrame:
    """One ledger row per courier and month of the order time.

    ``courier_orders``: orders with a known courier (order_key, ts, courier_id,
    rate, sum, tip_sum); cancelled orders and the running month count.
    ``couriers``: courier_id and name.
    """
    o = _periodised(courier_orders)
    candidates = [F.sum(tier_payout(F.col("sum"), i, tiers, legacy_gap)).alias(f"__p{i}")
                  for i in range(len(tiers))]
    agg = o.groupBy(*PERIOD).agg(
        F.count(F.lit(1)).alias("orders_count"),
        F.sum("sum").alias("__total"),
        F.sum("rate").alias("__rsum"),
        F.count("rate").alias("__rcnt"),
        F.avg("rate").cast("double").alias("rate_avg"),
        F.sum("tip_sum").alias("__tips"),
        *candidates)
    tier = tier_index(F.col("__rsum"), F.col("__rcnt"), tiers)
    order_sum = pick_tier(tier, [F.col(f"__p{i}").cast(AMOUNT) for i in range(len(tiers))])
    ledger = agg.select(
        *PERIOD, "orders_count", amount(F.col("__total")).alias("orders_total_sum"), "rate_avg",
        processing_fee(F.col("__total")).alias("order_processing_fee"),
        order_sum.alias("courier_order_sum"), amount(F.col("__tips")).alias("courier_tips_sum"))
    ledger = ledger.withColumn("courier_reward_sum",
                               courier_reward(F.col("courier_order_sum"), F.col("courier_tips_sum")))
    names = couriers.select("courier_id", F.col("name").alias("courier_name"))
    return ledger.join(names, "courier_id", "left").select(*LEDGER_COLUMNS)


def order_states(order_docs: DataFrame, seen_on: Callable[[str], Column]) -> DataFrame:
    """The orders as each run found them that saw a new version of them, with its day ``seen_on``."""
    return latest_order_headers(order_docs.withColumn("seen_on", seen_on("update_ts")), "seen_on")


def orders_at_closing(src: Sources, seen_on: Callable[[str], Column], closing: Column, users: DataFrame,
                      restaurants: DataFrame) -> DataFrame:
    """The couriers' orders of many runs in one pass, each as the run of the day ``closing`` saw it.

    ``seen_on`` gives the day of the first run that sees a row from the column of its
    arrival, ``closing`` the run that counts for an order from its time ``ts``; without one
    the order is left out.  ``users`` and ``restaurants`` hold the known ids and their ``seen_on``.
    """
    following = F.lead("seen_on").over(Window.partitionBy("order_key").orderBy("seen_on"))
    orders = order_states(src.order_docs, seen_on).withColumns({"closing": closing, "following": following}).where(
        F.col("order_status").isin(*FINAL_STATUSES) & (F.col("seen_on") <= F.col("closing"))
        & (F.col("following").isNull() | (F.col("following") > F.col("closing")))).drop("seen_on")
    in_time = F.col("seen_on") <= F.col("closing")
    orders = orders.join(users.hint("merge"), "user_id").where(in_time).drop("seen_on")
    orders = orders.join(restaurants, "restaurant_id").where(in_time).select("order_key", "closing", "ts")
    deliveries = staged_deliveries(src.delivery_feed, "fetched_at").select(
        F.col("order_id").alias("order_key"), "delivery_ts", "delivery_id", "courier_id", "rate", "sum", "tip_sum",
        seen_on("fetched_at").alias("seen_on"))
    chosen = latest_per_key(orders.join(deliveries.hint("merge"), "order_key").where(in_time), ["order_key", "closing"],
                            [F.col("delivery_ts"), F.col("delivery_id")], keep=["courier_id", "rate", "sum", "tip_sum", "ts"])
    return chosen.join(src.courier_feed.select(F.col("_id").alias("courier_id")), "courier_id", "left_semi")


def build_payout_audit(courier_orders: DataFrame, couriers: DataFrame,
                       tiers=PAYOUT_TIERS) -> DataFrame:
    """Per courier and month, the payout under the specified tier rule next to
    the source system's gap rule, their difference, and how many orders the
    gap rule leaves unpaid.

    Like the ledger, one aggregation sums every order's payout under every
    tier and both rules; the courier-month's tier is picked afterwards.
    """
    o = _periodised(courier_orders)
    n = len(tiers)
    per_tier = []
    for i in range(n):
        spec, gap = tier_payout(F.col("sum"), i, tiers), tier_payout(F.col("sum"), i, tiers, True)
        per_tier += [F.sum(spec).alias(f"__s{i}"), F.sum(gap).alias(f"__g{i}"),
                     F.count(F.when(F.col("sum").isNotNull() & gap.isNull(), True)).alias(f"__u{i}")]
    agg = o.groupBy(*PERIOD).agg(
        F.count(F.lit(1)).alias("orders_count"), F.sum("rate").alias("__rsum"),
        F.count("rate").alias("__rcnt"), F.avg("rate").cast("double").alias("rate_avg"),
        *per_tier)
    tier = tier_index(F.col("__rsum"), F.col("__rcnt"), tiers)
    specified = pick_tier(tier, [F.col(f"__s{i}").cast(AMOUNT) for i in range(n)])
    legacy = pick_tier(tier, [F.col(f"__g{i}").cast(AMOUNT) for i in range(n)])
    unpaid = pick_tier(tier, [F.col(f"__u{i}") for i in range(n)])
    audit = agg.select(
        *PERIOD, "orders_count", "rate_avg", tier_share(tier, tiers).alias("tier_share"),
        specified.alias("payout_specified"), legacy.alias("payout_legacy_gap"),
        (F.coalesce(specified, F.lit(0)) - F.coalesce(legacy, F.lit(0))).cast(AMOUNT)
        .alias("payout_difference"),
        F.coalesce(unpaid, F.lit(0)).alias("orders_unpaid_by_gap"))
    names = couriers.select("courier_id", F.col("name").alias("courier_name"))
    return audit.join(names, "courier_id", "left").select(
        "courier_id", "courier_name", "settlement_year", "settlement_month", "orders_count",
        "rate_avg", "tier_share", "payout_specified", "payout_legacy_gap", "payout_difference",
        "orders_unpaid_by_gap")


def build_order_payouts(courier_orders: DataFrame, tiers=PAYOUT_TIERS) -> DataFrame:
    """Each courier order priced by its courier-month's mean rating."""
    o = _periodised(courier_orders)
    stats = o.groupBy(*PERIOD).agg(F.sum("rate").alias("__rsum"), F.count("rate").alias("__rcnt"),
                                   F.avg("rate").cast("double").alias("rate_avg"))
    # Null-safe: orders without a placement time form their own period.
    s = stats.select(*[F.col(c).alias(f"__{c}") for c in PERIOD], "__rsum", "__rcnt", "rate_avg")
    j = o.join(s, [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in PERIOD])
    tier = tier_index(F.col("__rsum"), F.col("__rcnt"), tiers)
    payouts = [tier_payout(F.col("sum"), i, tiers) for i in range(len(tiers))]
    return j.select("order_key", "courier_id", "settlement_year", "settlement_month", "sum",
                    "rate_avg", tier_share(tier, tiers).alias("tier_share"),
                    pick_tier(tier, payouts).alias("payout"))


def refresh_ledger(stored: DataFrame, courier_orders: DataFrame, couriers: DataFrame,
                   today: dt.date, legacy_gap: bool = False) -> DataFrame:
    """Recompute the month before today's month and every later month; older
    months keep their stored rows even where late data would change them."""
    since = previous_month_start(today)
    recent = courier_orders.where(F.col("ts") >= F.lit(since).cast("timestamp_ntz"))
    fresh = build_ledger(recent, couriers, legacy_gap)
    fresh = fresh.where(from_previous_month(F.col("settlement_year"), F.col("settlement_month"), today))
    in_window = from_previous_month(F.col("settlement_year"), F.col("settlement_month"), today)
    return replace_window(stored, fresh, in_window)


def tier_distribution(ledger: DataFrame, tiers=PAYOUT_TIERS) -> DataFrame:
    """Courier-months per payout tier and month, with their total reward.

    The tier comes from rate_avg; shares are compared on the exact decimal
    value of the stored mean.
    """
    r = F.col("rate_avg")
    share = None
    for bound, s, _floor in tiers:
        test = r < F.lit(float(bound)) if bound is not None else r.isNotNull()
        val = F.lit(s).cast("decimal(4,2)")
        share = F.when(test, val) if share is None else share.when(test, val)
    return (ledger.withColumn("tier_share", F.when(r.isNotNull(), share))
            .groupBy("settlement_year", "settlement_month", "tier_share")
            .agg(F.count(F.lit(1)).alias("couriers"),
                 amount(F.sum("courier_reward_sum")).alias("reward")))


def delivery_minutes(deliveries: DataFrame) -> DataFrame:
    return deliveries.select("courier_id", F.year("delivery_ts").cast("int").alias("year"),
                             F.month("delivery_ts").cast("int").alias("month"),
                             minutes_between(F.col("order_ts"), F.col("delivery_ts")).alias("minutes"),
                             "rate", "tip_sum")


def build_courier_performance(deliveries: DataFrame) -> DataFrame:
    """Per courier and month of delivery: volume, mean minutes, ratings and tips.

    The mean duration is the exact sum of microseconds over the count, divided
    once, so it does not depend on the order in which tasks add partial sums.
    """
    d = deliveries.select(
        "courier_id", F.year("delivery_ts").cast("int").alias("year"),
        F.month("delivery_ts").cast("int").alias("month"),
        micros_between(F.col("order_ts"), F.col("delivery_ts")).alias("micros"), "rate", "tip_sum")
    mean_minutes = F.sum("micros").cast("double") / F.count("micros") / 60_000_000.0
    return d.groupBy("courier_id", "year", "month").agg(
        F.count(F.lit(1)).alias("deliveries"), mean_minutes.alias("avg_minutes"),
        F.count("rate").alias("rated"), F.avg("rate").cast("double").alias("avg_rate"),
        amount(F.sum("tip_sum")).alias("tips"))


# Rank error allowed by the quantile report, as a fraction of the group size;
# the sketch below is configured a hundred times tighter.
QUANTILE_ACCURACY = 10_000


def build_duration_quantiles(deliveries: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median and 90th-percentile delivery minutes per courier and month.

    ``percentile_approx`` keeps a bounded summary per group (rank error at
    most n/accuracy) and merges partial summaries map-side.
    """
    d = delivery_minutes(deliveries)
    q = F.percentile_approx("minutes", [0.5, 0.9], accuracy)
    return (d.groupBy("courier_id", "year", "month")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
            .select("courier_id", "year", "month", "n", F.col("__q")[0].alias("p50"),
                    F.col("__q")[1].alias("p90")))


# ------------------------------------------------------------ entry points


def courier_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly courier payout ledger over all data."""
    m = Model(Sources(spark, source_dir))
    return build_ledger(m.courier_orders, m.couriers)


def courier_ledger_legacy_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ledger under the source system's own 8%-tier rule, for reconciliation."""
    m = Model(Sources(spark, source_dir))
    return build_ledger(m.courier_orders, m.couriers, legacy_gap=True)


def courier_payout_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per courier and month: payout as specified, payout under the source
    system's gap rule, the difference and the orders the gap leaves unpaid."""
    m = Model(Sources(spark, source_dir))
    return build_payout_audit(m.courier_orders, m.couriers)


def courier_order_payouts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-order payout share and amount for every courier order."""
    return build_order_payouts(Model(Sources(spark, source_dir)).courier_orders)


def courier_tier_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Courier-months per payout tier per month."""
    return tier_distribution(courier_ledger(spark, source_dir))


def courier_monthly_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deliveries, delivery time, ratings and tips per courier and month."""
    return build_courier_performance(Model(Sources(spark, source_dir)).deliveries)


def delivery_duration_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and p90 delivery minutes per courier and month."""
    return build_duration_quantiles(Model(Sources(spark, source_dir)).deliveries)


def courier_ledger_refresh(spark: SparkSession, source_dir: str,
                           prior: dt.date = dt.date(2024, 5, 15),
                           today: dt.date = dt.date(2024, 6, 20)) -> DataFrame:
    """Ledger stored at ``prior`` (from order versions and deliveries seen
    before it), then refreshed at ``today`` on all data."""
    src = Sources(spark, source_dir)
    cutoff = F.lit(prior).cast("timestamp_ntz")
    seen = src.override(order_docs=src.order_docs.where(F.col("update_ts") < cutoff),
                        delivery_feed=src.delivery_feed.where(F.col("fetched_at") < cutoff))
    old = Model(seen)
    store = StateStore(spark, new_state_dir(spark, "courier_ledger_refresh"))
    stored = store.save("ledger", build_ledger(old.courier_orders, old.couriers))
    now = Model(src)
    return store.save("ledger", refresh_ledger(stored, now.courier_orders, now.couriers, today))


def ledger_monthly_close(spark: SparkSession, source_dir: str,
                         first_run: dt.date = dt.date(2023, 8, 1),
                         last_run: dt.date = dt.date(2024, 7, 1)) -> DataFrame:
    """The ledger after a refresh on the first of every month, each run seeing
    only data that had arrived by then; each run's ledger is persisted."""
    src = Sources(spark, source_dir)
    store = StateStore(spark, new_state_dir(spark, "ledger_monthly_close"))
    ledger = None
    today = first_run
    while today <= last_run:
        seen = Model(src.seen_before(dt.datetime.combine(today, dt.time())))
        if ledger is None:
            ledger = store.save("ledger", build_ledger(seen.courier_orders, seen.couriers)
                                .where(from_previous_month(F.col("settlement_year"),
                                                           F.col("settlement_month"), today)))
        else:
            ledger = store.save("ledger", refresh_ledger(ledger, seen.courier_orders,
                                                         seen.couriers, today))
        today = (today.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return ledger
