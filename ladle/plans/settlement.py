"""Daily restaurant settlement and the sales reports built on the fact.

The settlement groups sales lines of closed orders by restaurant version and
day.  ``count(DISTINCT order)`` is planned by Spark as a two-level aggregate
(first per order, then per group), both combined map-side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ladle.functions.calendar import date_literal, midnight
from ladle.functions.money import amount
from ladle.operators.asof import asof_lookup
from ladle.operators.incremental import closed_days
from ladle.operators.merge import additive_merge, replace_window
from ladle.operators.store import StateStore
from ladle.plans.audits import rank_changes
from ladle.plans.model import Model
from ladle.plans.settlement_book import SETTLEMENT_COLUMNS, SETTLEMENT_KEY, SettlementBook, priced
from ladle.schemas import CLOSED
from ladle.session import new_state_dir
from ladle.sources.tables import Sources

MEASURES = SETTLEMENT_COLUMNS[4:]
DEFAULT_TODAY = dt.date(2024, 7, 1)


def build_settlement(sales_lines: DataFrame, today: dt.date,
                     since: dt.date | None = None) -> DataFrame:
    """Settlement rows for closed days before ``today`` (from ``since`` on).

    Lines of orders whose status is exactly CLOSED count; the running day and
    later days are excluded; orders without lines do not appear.
    """
    start = None if since is None else dt.datetime.combine(since, dt.time())
    lines = sales_lines.where((F.col("order_status") == F.lit(CLOSED))
                              & closed_days(F.col("ts"), start, today))
    agg = lines.groupBy(*SETTLEMENT_KEY).agg(
        F.max("restaurant_name").alias("restaurant_name"),
        F.count_distinct("order_key").alias("orders_count"),
        F.sum("total_sum").alias("total"), F.sum("bonus_payment").alias("paid"),
        F.sum("bonus_grant").alias("granted"))
    return priced(agg)


def touched_days(old_lines: DataFrame, new_lines: DataFrame) -> DataFrame:
    """Days whose settlement may differ between two states of the sales lines:
    those of lines that appeared, vanished or changed (a symmetric difference
    of the lines' settlement-relevant fields)."""
    fields = ["event_id", "line_no", "order_key", "order_status", "restaurant_id",
              "restaurant_active_from", "restaurant_name", "settlement_date", "total_sum",
              "bonus_payment", "bonus_grant"]
    a = old_lines.select(*fields)
    b = new_lines.select(*fields)
    changed = a.exceptAll(b).unionByName(b.exceptAll(a))
    return changed.select("settlement_date").distinct()


def _refresh_parts(stored: DataFrame, sales_lines: DataFrame, today: dt.date,
                   cursor: dt.date, touched: DataFrame):
    """The stored rows a refresh keeps, the rows it replaces, the rows it
    writes, and the days of its window with why each is in it."""
    closed_since = ((F.col("settlement_date") >= date_literal(cursor))
                    & (F.col("settlement_date") < date_literal(today)))
    days = touched.where(F.col("settlement_date") < date_literal(today)).select(
        "settlement_date", F.lit(True).alias("__touched"))
    lines = sales_lines.join(days, "settlement_date", "left")
    lines = lines.where(closed_since | F.col("__touched").isNotNull())
    fresh = build_settlement(lines, today).select(*SETTLEMENT_COLUMNS)
    stored_marked = stored.join(days, "settlement_date", "left")
    in_window = F.coalesce(closed_since | F.col("__touched").isNotNull(), F.lit(False))
    kept = stored_marked.where(~in_window).select(*SETTLEMENT_COLUMNS)
    replaced = stored_marked.where(in_window).select(*SETTLEMENT_COLUMNS)
    return kept, replaced, fresh, days


def refresh_settlement(stored: DataFrame, sales_lines: DataFrame, today: dt.date,
                       cursor: dt.date, touched: DataFrame) -> DataFrame:
    """Recompute every day that closed since the cursor plus earlier days
    touched by late data, and replace those days' rows."""
    kept, _replaced, fresh, _days = _refresh_parts(stored, sales_lines, today, cursor, touched)
    return kept.unionByName(fresh)


def refresh_log(stored: DataFrame, sales_lines: DataFrame, today: dt.date,
                cursor: dt.date, touched: DataFrame) -> DataFrame:
    """One row per day a refresh replaced: whether it closed since the cursor
    or was touched by late data, the stored rows removed and the rows written,
    with their totals."""
    _kept, replaced, fresh, days = _refresh_parts(stored, sales_lines, today, cursor, touched)
    def per_day(df: DataFrame, what: str) -> DataFrame:
        return df.groupBy("settlement_date").agg(
            F.count(F.lit(1)).alias(f"rows_{what}"),
            amount(F.sum("orders_total_sum")).alias(f"total_{what}"),
            amount(F.sum("restaurant_reward_sum")).alias(f"reward_{what}"))
    log = (per_day(replaced, "replaced").join(per_day(fresh, "written"), "settlement_date",
                                               "full_outer")
           .join(days, "settlement_date", "left"))
    return log.select(
        F.lit(cursor).alias("window_since"), F.lit(today).alias("window_until"),
        "settlement_date",
        ((F.col("settlement_date") >= date_literal(cursor))
         & (F.col("settlement_date") < date_literal(today))).alias("closed_since_cursor"),
        F.col("__touched").isNotNull().alias("touched_by_late_data"),
        F.coalesce("rows_replaced", F.lit(0)).alias("rows_replaced"), "total_replaced",
        "reward_replaced",
        F.coalesce("rows_written", F.lit(0)).alias("rows_written"), "total_written",
        "reward_written")


class OverlappingWindow(ValueError):
    """An additive refresh would count days that were already added."""


class AdditiveReport:
    """A settlement report that grows by whole windows of closed days.

    The windows already added are stored with the report and committed together,
    so a window that would add days twice is refused in any later session, and a
    run stopped before its commit leaves neither.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.store = spark, StateStore(spark, folder)

    def add(self, sales_lines: DataFrame, since: dt.date | None, until: dt.date) -> DataFrame:
        """Add the measures of days since <= d < until onto the stored rows; None: from the first day."""
        first = since or dt.date.min
        if first >= until:
            raise ValueError(f"window from {first} to {until} holds no day")
        windows, stored = self.store.get("windows"), self.store.get("report")
        if windows is not None:
            clash = windows.where((F.col("since") < date_literal(until))
                                  & (F.col("until") > date_literal(first))).first()
            if clash:
                raise OverlappingWindow(f"days {first} to {until} overlap {clash.since} to {clash.until}, "
                                        "which the report already holds")
        fresh = build_settlement(sales_lines, until, since=since).select(*SETTLEMENT_COLUMNS)
        merged = fresh if stored is None else additive_merge(
            stored, fresh, SETTLEMENT_KEY, add=MEASURES, overwrite=["restaurant_name"])
        window = self.spark.createDataFrame([(first, until)], "since date, until date")
        report = self.store.save("report", merged.select(*SETTLEMENT_COLUMNS), defer=True)
        self.store.save("windows", window if windows is None else windows.unionByName(window), defer=True)
        self.store.commit()
        return report

    def cursor(self) -> dt.date | None:
        """The end of the latest window added; None before the first."""
        windows = self.store.get("windows")
        return None if windows is None else windows.agg(F.max("until")).first()[0]


def monthly_revenue(settlement: DataFrame) -> DataFrame:
    """Roll settlement rows up to restaurant and calendar month across versions;
    the name is that of the latest version active in the month."""
    s = settlement.select("*", F.year("settlement_date").cast("int").alias("settlement_year"),
                          F.month("settlement_date").cast("int").alias("settlement_month"))
    name = F.max(F.struct("restaurant_active_from", "restaurant_name"))["restaurant_name"]
    return s.groupBy("restaurant_id", "settlement_year", "settlement_month").agg(
        name.alias("restaurant_name"), F.sum("orders_count").cast("long").alias("orders_count"),
        amount(F.sum("orders_total_sum")).alias("orders_total_sum"),
        amount(F.sum("order_processing_fee")).alias("order_processing_fee"),
        amount(F.sum("restaurant_reward_sum")).alias("restaurant_reward_sum"))


def sales_ranking(sales_lines: DataFrame, top: int = 10) -> DataFrame:
    """Each restaurant-month's ``top`` products by revenue (product_id breaks ties;
    NULL revenue ranks last).  Lines are aggregated per product first, so the
    ranking window sees one row per product, however hot the restaurant."""
    lines = sales_lines.where(F.col("order_status") == F.lit(CLOSED))
    per_product = lines.groupBy("restaurant_id", F.year("ts").cast("int").alias("year"),
                                F.month("ts").cast("int").alias("month"), "product_id").agg(
        amount(F.sum("total_sum")).alias("revenue"), F.sum("count").cast("long").alias("quantity"))
    w = Window.partitionBy("restaurant_id", "year", "month").orderBy(
        F.col("revenue").desc_nulls_last(), F.col("product_id").asc())
    ranked = per_product.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= top).select(
        "restaurant_id", "year", "month", "rank", "product_id", "revenue", "quantity")


def bonus_liability(sales_lines: DataFrame) -> DataFrame:
    lines = sales_lines.where(F.col("order_status") == F.lit(CLOSED))
    agg = lines.groupBy(F.year("ts").cast("int").alias("year"),
                        F.month("ts").cast("int").alias("month")).agg(
        F.count_distinct("order_key").alias("orders"),
        amount(F.sum("bonus_grant")).alias("bonus_granted"),
        amount(F.sum("bonus_payment")).alias("bonus_paid"))
    return agg.withColumn("net", amount(F.col("bonus_granted") - F.col("bonus_paid")))


def sales_by_rank(sales_lines: DataFrame, buyers: DataFrame, changes: DataFrame,
                  ranks: DataFrame) -> DataFrame:
    """Closed sale lines summed per the buyer's loyalty rank at order time and
    per month of the order.

    ``buyers``: event_id and the bonus account (user_id) of each event.
    ``changes``: rank events (id, event_ts, user_id, rank_id); the rank in
    force at a time is that of the latest event at or before it, ties going to
    the greatest event id.  Lines whose buyer had no rank yet keep a NULL rank.
    """
    lines = (sales_lines.where(F.col("order_status") == CLOSED)
             .join(buyers, "event_id", "left")
             .select("event_id", "line_no", "order_key", "user_id", "ts", "total_sum",
                     "bonus_payment", "bonus_grant"))
    ranked = asof_lookup(lines, changes, key="user_id", row_ts="ts", change_ts="event_ts",
                         values=["rank_id"], tie_break=["id"])
    names = ranks.select(F.col("id").alias("rank_id"), F.col("name").alias("rank_name"))
    return (ranked.groupBy("rank_id", F.year("ts").cast("int").alias("year"),
                           F.month("ts").cast("int").alias("month"))
            .agg(F.count(F.lit(1)).alias("lines_count"),
                 F.count_distinct("order_key").alias("orders_count"),
                 F.count_distinct("user_id").alias("buyers_count"),
                 amount(F.sum("total_sum")).alias("total_sum"),
                 amount(F.sum("bonus_payment")).alias("bonus_payment_sum"),
                 amount(F.sum("bonus_grant")).alias("bonus_granted_sum"))
            .join(names, "rank_id", "left")
            .select("rank_id", "rank_name", "year", "month", "lines_count", "orders_count",
                    "buyers_count", "total_sum", "bonus_payment_sum", "bonus_granted_sum"))


def payment_reconciliation(m: Model) -> DataFrame:
    """Closed orders against the bonus transactions matched to them."""
    from ladle.operators.latest import latest_order_versions
    from ladle.plans.model import explode_lines
    orders = m.dim_orders.where(F.col("order_status") == F.lit(CLOSED)).select("order_key")
    cost = latest_order_versions(m.src.order_docs, keep=["cost"]).select(
        F.col("_id").alias("order_key"), F.col("cost").alias("doc_cost"))
    ev = m.event_orders.where(F.col("matched"))
    n_events = ev.groupBy(F.col("order_id").alias("order_key")).agg(
        F.count(F.lit(1)).alias("n_events"))
    lines = explode_lines(ev, ["event_id", "order_id"])
    totals = lines.groupBy(F.col("order_id").alias("order_key")).agg(
        amount(F.sum("product_cost")).alias("lines_total"))
    j = (orders.join(cost, "order_key", "left").join(n_events, "order_key", "left")
         .join(totals, "order_key", "left")
         .withColumn("n_events", F.coalesce("n_events", F.lit(0)).cast("long")))
    status = (F.when(F.col("n_events") == 0, F.lit("no_event"))
              .when(F.col("n_events") > 1, F.lit("repeated_event"))
              .when(F.col("lines_total").isNull() | F.col("doc_cost").isNull()
                    | (F.col("lines_total") != F.col("doc_cost")), F.lit("cost_mismatch"))
              .otherwise(F.lit("ok")))
    return j.select("order_key", "doc_cost", "n_events", "lines_total", status.alias("status"))


# ------------------------------------------------------------ entry points


def sales_lines_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sales fact line with its order, restaurant version and order time."""
    return Model(Sources(spark, source_dir)).sales_lines


def settlement_report(spark: SparkSession, source_dir: str,
                      today: dt.date = DEFAULT_TODAY) -> DataFrame:
    """Daily restaurant settlement for closed days before ``today``."""
    return build_settlement(Model(Sources(spark, source_dir)).sales_lines, today)


def _seen_by_settlement(src: Sources, prior: dt.date) -> Sources:
    cutoff = midnight(date_literal(prior))
    return src.override(order_docs=src.order_docs.where(F.col("update_ts") < cutoff),
                        outbox=src.outbox.where(F.col("event_ts") < cutoff))


def settlement_refresh(spark: SparkSession, source_dir: str,
                       prior: dt.date = dt.date(2024, 4, 1),
                       today: dt.date = DEFAULT_TODAY) -> DataFrame:
    """Report stored at ``prior`` (from data seen by then), refreshed at
    ``today`` from nothing but the order versions and events that arrived since."""
    src = Sources(spark, source_dir)
    book = SettlementBook(spark, new_state_dir(spark, "settlement_refresh"))
    book.refresh(_seen_by_settlement(src, prior), prior)
    cutoff = midnight(date_literal(prior))
    book.refresh(src.override(order_docs=src.order_docs.where(F.col("update_ts") >= cutoff),
                              outbox=src.outbox.where(F.col("event_ts") >= cutoff)), today)
    return book.report()


def settlement_window_log(spark: SparkSession, source_dir: str,
                          prior: dt.date = dt.date(2024, 4, 1),
                          today: dt.date = DEFAULT_TODAY) -> DataFrame:
    """The window applied by the refresh of ``settlement_refresh`` (report
    stored at ``prior``, refreshed at ``today``), day by day: why each day was
    recomputed and what rows it replaced and wrote."""
    src = Sources(spark, source_dir)
    store = StateStore(spark, new_state_dir(spark, "settlement_window_log"))
    old_lines = store.save("lines", Model(_seen_by_settlement(src, prior)).sales_lines)
    stored = store.save("report", build_settlement(old_lines, prior))
    new_lines = store.save("lines", Model(src).sales_lines)
    return refresh_log(stored, new_lines, today, prior, touched_days(old_lines, new_lines))


def settlement_additive_refresh(spark: SparkSession, source_dir: str,
                                prior: dt.date = dt.date(2024, 4, 1),
                                today: dt.date = DEFAULT_TODAY) -> DataFrame:
    """Report stored at ``prior``, then the days prior <= d < today added onto it
    the source system's way (late data for earlier days stays uncounted)."""
    src = Sources(spark, source_dir)
    report = AdditiveReport(spark, new_state_dir(spark, "settlement_additive_refresh"))
    report.add(Model(_seen_by_settlement(src, prior)).sales_lines, None, prior)
    return report.add(Model(src).sales_lines, report.cursor(), today)


def restaurant_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Settlement rolled up to restaurant and calendar month."""
    return monthly_revenue(settlement_report(spark, source_dir, DEFAULT_TODAY))


def product_sales_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top ten products by revenue per restaurant and month."""
    return sales_ranking(Model(Sources(spark, source_dir)).product_sales_lines)


def bonus_liability_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bonus points granted and spent per month, from closed orders' lines."""
    return bonus_liability(Model(Sources(spark, source_dir)).sales_lines)


def order_payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Closed orders' own cost against their bonus-transaction lines."""
    return payment_reconciliation(Model(Sources(spark, source_dir)))


def sales_by_loyalty_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Closed sales per the buyer's loyalty rank at order time, per month."""
    src = Sources(spark, source_dir)
    m = Model(src)
    buyers = m.resolved_events.select("event_id", "user_id")
    return sales_by_rank(m.sales_lines, buyers, rank_changes(src.outbox), src.bonus_ranks)
