"""The settlement mart kept as a book of signed changes.

A refresh reads only what arrived since the last one: new bonus events and new
order versions.  From them it works out which orders changed, takes off what
those orders had added to the mart and adds what they add now.  Nothing stored
is rewritten, and no event is parsed twice.  The book has four tables that only
grow, all with at most a row per changed order and refresh:

* ``sold``: lines and amounts of each order's events, per order, user and restaurant;
* ``orders``: the order versions that were the latest of a refresh;
* ``entries``: signed lines and amounts per order, restaurant version and day;
* ``changes``: the entries of a refresh added up over its orders.

The mart is the sum of the changes.  An order counts as one while it has lines and
is closed, so the number of distinct orders can fall as well as rise.
Sums are kept with the number of values in them: a sum of no values is NULL.

A line counts if its product was on its restaurant's open menu when its event was
loaded.  The parts of one refresh are committed together with its window, so one
that stopped half-way is simply run again.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from ladle.functions.calendar import date_literal
from ladle.functions.money import amount, processing_fee, restaurant_reward
from ladle.operators.latest import ORDER_VERSION_RANK, latest_order_headers, latest_order_versions
from ladle.operators.store import StateStore
from ladle.plans.model import Model, explode_lines, resolved_final_orders, version_at
from ladle.schemas import CLOSED
from ladle.sources.tables import Sources

SETTLEMENT_KEY = ["restaurant_id", "restaurant_active_from", "settlement_date"]
SETTLEMENT_COLUMNS = SETTLEMENT_KEY[:2] + ["restaurant_name", "settlement_date", "orders_count",
                                           "orders_total_sum", "orders_bonus_payment_sum",
                                           "orders_bonus_granted_sum", "order_processing_fee",
                                           "restaurant_reward_sum"]
SUMS = {"total": "product_cost", "paid": "bonus_payment", "granted": "bonus_grant"}
COUNTED = ["lines", *[f"{s}_values" for s in SUMS], *SUMS]
MEASURES = ["orders", *COUNTED]
ENTRY = [*SETTLEMENT_KEY, "restaurant_name"]
BUYER = ["order_id", "order_user_id", "restaurant_id"]


def priced(totals: DataFrame) -> DataFrame:
    """The mart's rows from their key, name, orders_count and the sums total, paid and granted."""
    return totals.select(
        "restaurant_id", "restaurant_active_from", "restaurant_name", "settlement_date", "orders_count",
        amount(F.col("total")).alias("orders_total_sum"),
        amount(F.col("paid")).alias("orders_bonus_payment_sum"),
        amount(F.col("granted")).alias("orders_bonus_granted_sum"),
        processing_fee(F.col("total")).alias("order_processing_fee"),
        restaurant_reward(F.col("total"), F.col("paid")).alias("restaurant_reward_sum"))


def _added(rows: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    """Counts and sums added up per key."""
    return rows.groupBy(*keys).agg(*[F.sum(c).cast(rows.schema[c].dataType).alias(c) for c in measures])


def _moves(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Signed rows added up per key, without those that come to nothing."""
    return _added(rows, keys, MEASURES).where(reduce(lambda a, b: a | b, [F.col(c) != 0 for c in MEASURES]))


def listed_products(src: Sources) -> DataFrame:
    """The products on the restaurants' open menus."""
    return Model(src).open_products.select("restaurant_id", "product_id")


def event_sales(arrived: Sources, listed: DataFrame) -> DataFrame:
    """Lines and amounts of the events, per order, buyer and restaurant that lists the products."""
    m = Model(arrived)
    lines = explode_lines(m.resolved_events.where("user_resolved"), ["order_id", "order_user_id"])
    return lines.join(listed, "product_id").groupBy(*BUYER).agg(
        F.count(F.lit(1)).alias("lines"), *[F.count(c).alias(f"{s}_values") for s, c in SUMS.items()],
        *[F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,2)").alias(s) for s, c in SUMS.items()])


def settled(sold: DataFrame, orders: DataFrame, arrived: Sources) -> DataFrame:
    """What orders add to the mart: a row per closed order that has lines, with the mart's key."""
    final, _ = resolved_final_orders(latest_order_headers(orders), arrived.user_docs, arrived.restaurant_docs)
    versions = Model(arrived).restaurant_versions
    closed = version_at(final.where((F.col("order_status") == CLOSED) & F.col("ts").isNotNull()), versions)
    names = versions.select("restaurant_id", F.col("active_from").alias("restaurant_active_from"), "restaurant_name")
    named = closed.join(names, ["restaurant_id", "restaurant_active_from"], "left").select(
        F.col("order_key").alias("order_id"), F.col("user_id").alias("order_user_id"), "restaurant_id",
        "restaurant_active_from", "restaurant_name", F.to_date("ts").alias("settlement_date"))
    return _added(sold, BUYER, COUNTED).join(named, BUYER).select(
        "order_id", *ENTRY, F.lit(1).cast("long").alias("orders"), *COUNTED)


class SettlementBook:
    """The mart of one state folder; any session that opens the folder continues it."""

    def __init__(self, spark: SparkSession, root: str):
        self.store = StateStore(spark, root)

    def _before(self, day: dt.date, table: str) -> DataFrame | None:
        """What refreshes of earlier days entered in a table."""
        return self.store.get_all([n for n in self.store.names() if f"{table}-" <= n < f"{table}-{day}"])

    def window(self) -> tuple[dt.date | None, dt.date] | None:
        """The last window of days applied, as (since, until)."""
        stored = self.store.get("window")
        return None if stored is None else tuple(stored.first())

    def refresh(self, arrived: Sources, today: dt.date, listed: DataFrame | None = None) -> None:
        """Enter what arrived since the last refresh: ``arrived`` has only new rows in
        order_docs and outbox.  ``listed`` may supply its :func:`listed_products`.
        A refresh that was applied already changes nothing."""
        last = self.window()
        if last is not None and today <= last[1]:
            return
        s = self.store
        sold, orders, entries = (self._before(today, table) for table in ("sold", "orders", "entries"))
        new_sold = s.save(f"sold-{today}", event_sales(
            arrived, listed_products(arrived) if listed is None else listed), defer=True)
        rank = list(dict.fromkeys(c.split(".")[0] for c in ORDER_VERSION_RANK))
        new_orders = s.save(f"orders-{today}", latest_order_versions(arrived.order_docs, keep=rank), defer=True)
        if sold is None:
            moved = settled(new_sold, new_orders, arrived)
        else:
            changed = new_sold.select("order_id").union(new_orders.select("_id")).distinct()
            now = settled(sold.join(changed, "order_id", "left_semi").unionByName(new_sold),
                          orders.join(changed, F.col("_id") == F.col("order_id"), "left_semi").unionByName(new_orders),
                          arrived)
            before = entries.join(changed, "order_id", "left_semi")
            moved = now.unionByName(before.select(*[(-F.col(c)).alias(c) if c in MEASURES else c for c in before.columns]))
        entered = s.save(f"entries-{today}", _moves(moved, ["order_id", *ENTRY]), defer=True)
        s.save(f"changes-{today}", _moves(entered, ENTRY), defer=True)
        s.save("window", s.spark.createDataFrame([(last and last[1], today)], "since date, until date"))

    def report(self) -> DataFrame:
        """The mart for all days closed before the last refresh's day."""
        until = self.window()[1]
        changes = self._before(until + dt.timedelta(days=1), "changes")
        sums = changes.where(F.col("settlement_date") < date_literal(until)).groupBy(*SETTLEMENT_KEY).agg(
            F.max("restaurant_name").alias("restaurant_name"), F.sum("orders").alias("orders_count"),
            *[F.sum(c).alias(c) for c in COUNTED])
        known = {s: F.when(F.col(f"{s}_values") > 0, F.col(s).cast("decimal(24,2)")) for s in SUMS}
        return priced(sums.where("lines > 0").withColumns(known))
