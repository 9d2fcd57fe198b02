"""The warehouse's derived tables as lazy DataFrame plans.

:class:`Model` builds every staging, dimension and fact table from one set of
source tables.  Each property is a plan, not data: Spark runs nothing until
a caller writes or collects a result, and plans that share a property share
its exchanges.  The same builders serve the full rebuild and, given earlier
state, the incremental runs in :mod:`ladle.plans.warehouse`.

Joins of events and orders with users, accounts, products and each other are
merge joins, so that none of these growing tables passes through the driver
to be broadcast.  Restaurants are few and may be broadcast.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window, functions as F

from ladle.functions import payloads
from ladle.functions.calendar import calendar_parts, ts_literal
from ladle.operators.history import member_history, scd2_merge, versions_from_changes
from ladle.operators.keys import max_id, number_rows
from ladle.operators.latest import (earliest, latest_order_headers, latest_per_key,
                                   spread_small_input)
from ladle.operators.merge import type1_merge
from ladle.schemas import (BONUS_TRANSACTION, DELIVERY_COLUMNS, FINAL_STATUSES, MONEY,
                           OPEN_END)
from ladle.sources.tables import Sources


# ---------------------------------------------------------------- staging


def staged_couriers(courier_feed: DataFrame) -> DataFrame:
    """One row per courier id of a full listing; the greatest non-null name wins."""
    return (courier_feed.groupBy("_id").agg(F.max("name").alias("name"))
            .select(F.col("_id").alias("courier_id"), "name"))


def staged_deliveries(delivery_feed: DataFrame, *also: str) -> DataFrame:
    """One row per delivery id, from its earliest-fetched copy, with the columns ``also``.

    Ties go to the greatest delivery_ts, then the greatest order_id.  An
    aggregate, so repeated copies are combined before the shuffle.
    """
    order = [earliest(F.col("fetched_at")), F.col("delivery_ts"), F.col("order_id")]
    return latest_per_key(delivery_feed, ["delivery_id"], order,
                          keep=[*DELIVERY_COLUMNS, *also]).select(*DELIVERY_COLUMNS, *also)


# ---------------------------------------------------------------- dimensions


def latest_users(user_docs: DataFrame) -> DataFrame:
    """Each user's latest version (ties: greatest name, then login; nulls lowest)."""
    order = [F.col("update_ts"), F.col("name"), F.col("login")]
    return latest_per_key(user_docs, ["_id"], order, keep=["name", "login", "update_ts"])


def user_rows(user_docs: DataFrame) -> DataFrame:
    return latest_users(user_docs).select(F.col("_id").alias("user_id"),
                                          F.col("name").alias("user_name"),
                                          F.col("login").alias("user_login"), "update_ts")


def build_dim_users(user_docs: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Type-1 users with stable surrogate ids and the update time of the version they show."""
    return type1_merge(existing, user_rows(user_docs), ["user_id"], 
                       version=["update_ts", "user_name", "user_login"])


def build_dim_couriers(courier_feed: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Type-1 couriers from a full snapshot; couriers missing later keep their row."""
    return type1_merge(existing, staged_couriers(courier_feed), ["courier_id"])


def restaurant_changes(restaurant_docs: DataFrame) -> DataFrame:
    """One name per restaurant and update time: the greatest name of that time."""
    return (restaurant_docs.groupBy("_id", "update_ts").agg(F.max("name").alias("name"))
            .select(F.col("_id").alias("restaurant_id"), "update_ts",
                    F.col("name").alias("restaurant_name")))


def restaurant_versions(restaurant_docs: DataFrame) -> DataFrame:
    """Type-2 restaurant versions without surrogate ids."""
    return versions_from_changes(restaurant_changes(restaurant_docs), ["restaurant_id"],
                                 ["update_ts"], ["restaurant_name"])


def build_dim_restaurants(restaurant_docs: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Type-2 restaurants: a new version whenever the name changes."""
    changes = restaurant_changes(restaurant_docs)
    if existing is None:
        versions = versions_from_changes(changes, ["restaurant_id"], ["update_ts"],
                                         ["restaurant_name"]).withColumn("id", F.lit(None).cast("long"))
    else:
        versions = scd2_merge(existing, changes, ["restaurant_id"], ["restaurant_name"], "update_ts")
    return _fill_ids(versions, existing, ["restaurant_id", "active_from"]).select(
        "id", "restaurant_id", "restaurant_name", "active_from", "active_to")


def menu_snapshots(restaurant_docs: DataFrame) -> DataFrame:
    """One menu per restaurant and update time.

    Exact repeats count once; of rows sharing a time the greatest name, then
    the longest menu counts.  If that one's menu is NULL, the time has no snapshot
    (see :func:`rejected_menus`); an empty menu is a snapshot that lists nothing.
    """
    pick = F.max(F.struct(F.col("name"), F.size("menu").alias("n"), F.col("menu")))
    return (restaurant_docs.groupBy("_id", "update_ts").agg(pick.alias("p"))
            .where(F.col("p.menu").isNotNull())
            .select(F.col("_id").alias("restaurant_id"), "update_ts",
                    F.col("p.menu").alias("menu")))


def rejected_menus(restaurant_docs: DataFrame) -> DataFrame:
    """Restaurant documents that cannot feed the product history: NULL menus."""
    return restaurant_docs.where(F.col("menu").isNull()).select("_id", "update_ts", "name")


def product_history(restaurant_docs: DataFrame, existing: DataFrame | None = None):
    """(product versions without new ids, delistings) from menu snapshots."""
    snaps = menu_snapshots(restaurant_docs).select(
        "restaurant_id", "update_ts",
        F.transform("menu", lambda m: F.struct(m["_id"].alias("product_id"),
                                               m["name"].alias("product_name"),
                                               m["price"].alias("product_price"))).alias("menu"))
    return member_history(existing, snaps, "restaurant_id", "update_ts", "menu", "product_id",
                          ["product_name", "product_price"])


def build_dim_products(restaurant_docs: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Type-2 products tracking name and price; delisted products close."""
    versions, _closings = product_history(restaurant_docs, existing)
    return _fill_ids(versions, existing, ["restaurant_id", "product_id", "active_from"]).select(
        "id", "restaurant_id", "product_id", "product_name", "product_price",
        "active_from", "active_to")


def build_dim_timestamps(latest_orders: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Calendar rows, one per distinct time at which an order was placed whose latest
    status is final; only new times are appended."""
    times = latest_orders.where(F.col("order_status").isin(*FINAL_STATUSES) & F.col("ts").isNotNull()).select("ts")
    if existing is not None:
        times = times.distinct().join(existing.select("ts"), "ts", "left_anti")
    out = calendar_rows(number_rows(times, ["ts"], start=max_id(existing)))
    return out if existing is None else existing.select(*out.columns).unionByName(out)


def calendar_rows(numbered_times: DataFrame) -> DataFrame:
    """The calendar's columns for rows of id and ts."""
    parts = calendar_parts(F.col("ts"))
    return numbered_times.select("id", "ts", *[c.alias(n) for n, c in parts.items()]).select(
        "id", "ts", "year", "month", "day", "time", "date")


def _fill_ids(rows: DataFrame, existing: DataFrame | None, key_cols: list[str]) -> DataFrame:
    """Give rows whose ``id`` is NULL new ids above every existing id."""
    have = rows.where(F.col("id").isNotNull())
    need = rows.where(F.col("id").isNull()).drop("id")
    start = max_id(existing) if existing is not None else 0
    ids = number_rows(need, key_cols, "id", start=start)
    return have.unionByName(need.join(ids, key_cols).select(*have.columns))


# ---------------------------------------------------------------- orders


def resolved_final_orders(latest_orders: DataFrame, user_docs: DataFrame,
                          restaurant_docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(loadable, set aside) final orders from the headers of their latest versions.

    An order loads when its latest status is CLOSED or CANCELLED, its user is
    a known user document and its restaurant a known restaurant document.
    Final orders failing a lookup are set aside with the reason.
    """
    final = latest_orders.where(F.col("order_status").isin(*FINAL_STATUSES))
    users = user_docs.select(F.col("_id").alias("user_id")).distinct().withColumn("__u", F.lit(True))
    rests = (restaurant_docs.select(F.col("_id").alias("restaurant_id")).distinct()
             .withColumn("__r", F.lit(True)))
    checked = final.join(users.hint("merge"), "user_id", "left").join(rests, "restaurant_id", "left")
    ok = F.col("__u").isNotNull() & F.col("__r").isNotNull()
    cols = ["order_key", "order_status", "user_id", "restaurant_id", "ts"]
    loadable = checked.where(ok).select(*cols)
    aside = checked.where(~ok).select(
        *cols, F.when(F.col("__u").isNull(), F.lit("unknown_user"))
        .otherwise(F.lit("unknown_restaurant")).alias("reason"))
    return loadable, aside


def version_at(orders: DataFrame, versions: DataFrame, at: str = "ts") -> DataFrame:
    """Attach the restaurant version valid at the order time, the earliest version
    when the order precedes them all, or the open one when the order has no time
    (an equi-join on the restaurant with a range condition; a restaurant has few
    versions)."""
    v = versions.select(
        F.col("restaurant_id").alias("__rid"), F.col("active_from").alias("restaurant_active_from"),
        F.col("active_to").alias("__to"),
        F.min("active_from").over(Window.partitionBy("restaurant_id")).alias("__first"))
    cond = ((F.col("restaurant_id") == F.col("__rid"))
            & (((F.col("restaurant_active_from") <= F.col(at)) & (F.col(at) < F.col("__to")))
               | ((F.col("restaurant_active_from") == F.col("__first")) & (F.col(at) < F.col("__first")))
               | (F.col(at).isNull() & (F.col("__to") == ts_literal(OPEN_END)))))
    return orders.join(v, cond, "left").drop("__rid", "__to", "__first")


def chosen_deliveries(deliveries: DataFrame, courier_feed: DataFrame) -> DataFrame:
    """Per order, the delivery with the greatest delivery_ts, then delivery_id,
    flagged by whether its courier is in the courier listing."""
    chosen = latest_per_key(deliveries, ["order_id"], [F.col("delivery_ts"), F.col("delivery_id")],
                            keep=["courier_id", "rate", "sum", "tip_sum"])
    couriers = (courier_feed.select(F.col("_id").alias("courier_id")).distinct()
                .withColumn("courier_known", F.lit(True)))
    return (chosen.join(couriers, "courier_id", "left")
            .withColumn("courier_known", F.coalesce("courier_known", F.lit(False))))


def orders_with_delivery(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Orders with their chosen delivery's raw fields (NULL when none arrived)."""
    d = deliveries.select(F.col("order_id").alias("order_key"),
                          F.col("courier_id").alias("raw_courier_id"),
                          F.col("rate").alias("raw_rate"), F.col("sum").alias("raw_sum"),
                          F.col("tip_sum").alias("raw_tip_sum"), "courier_known",
                          F.lit(True).alias("has_delivery"))
    return orders.join(d, "order_key", "left").withColumn(
        "has_delivery", F.coalesce("has_delivery", F.lit(False)))


def courier_fields(df: DataFrame) -> list[Column]:
    """courier_id, rate, sum and tip_sum: the delivery's when its courier is
    known, otherwise all NULL."""
    known = F.coalesce(F.col("courier_known"), F.lit(False))
    return [F.when(known, F.col("raw_courier_id")).alias("courier_id"),
            F.when(known, F.col("raw_rate")).alias("rate"),
            F.when(known, F.col("raw_sum")).alias("sum"),
            F.when(known, F.col("raw_tip_sum")).alias("tip_sum")]


DIM_ORDER_COLUMNS = ["order_key", "order_status", "user_id", "restaurant_id",
                     "restaurant_active_from", "ts", "courier_id", "rate", "sum", "tip_sum"]


# ---------------------------------------------------------------- bonus events


def parse_bonus_transactions(outbox: DataFrame) -> DataFrame:
    """Bonus-transaction rows with typed payload fields and a status.

    Columns: event_id, event_ts, event_value, status, user_id, order_id,
    order_date, n_lines, payments (ARRAY<VARIANT>).
    """
    events = (outbox.where(F.col("event_type") == F.lit(BONUS_TRANSACTION))
              .select(F.col("id").alias("event_id"), "event_ts", "event_value"))
    parsed = payloads.with_parsed(spread_small_input(events, "event_id"), "event_value")
    return payloads.type_bonus_transactions(parsed).select(
        "event_id", "event_ts", "event_value", "status", "user_id", "order_id", "order_date",
        "n_lines", "payments")


def explode_lines(events: DataFrame, keep: list[str]) -> DataFrame:
    """One typed row per element of each event's payments, 1-based line_no."""
    lines = events.select(*keep, F.posexplode("payments").alias("__pos", "__line"))
    f = payloads.payment_line_fields(F.col("__line"))
    return lines.select(*keep, (F.col("__pos") + 1).cast("int").alias("line_no"),
                        *[c.alias(n) for n, c in f.items()])


class Model:
    """Derived warehouse tables of one source folder, as lazy plans."""

    def __init__(self, sources: Sources):
        self.src = sources
        self.spark = sources.spark

    # staging
    @cached_property
    def deliveries(self) -> DataFrame:
        return staged_deliveries(self.src.delivery_feed)

    @cached_property
    def couriers(self) -> DataFrame:
        return staged_couriers(self.src.courier_feed)

    # dimensions (ids only where a caller asks for the dimension table)
    @cached_property
    def restaurant_versions(self) -> DataFrame:
        return restaurant_versions(self.src.restaurant_docs)

    @cached_property
    def product_history(self):
        return product_history(self.src.restaurant_docs)

    @cached_property
    def product_versions(self) -> DataFrame:
        return self.product_history[0]

    @cached_property
    def open_products(self) -> DataFrame:
        return self.product_versions.where(F.col("active_to") == ts_literal(OPEN_END))

    @cached_property
    def latest_orders(self) -> DataFrame:
        return latest_order_headers(self.src.order_docs)

    @cached_property
    def resolved_orders(self):
        return resolved_final_orders(self.latest_orders, self.src.user_docs, self.src.restaurant_docs)

    @cached_property
    def chosen_deliveries(self) -> DataFrame:
        return chosen_deliveries(self.deliveries, self.src.courier_feed)

    @cached_property
    def orders_delivery(self) -> DataFrame:
        """Loadable final orders with raw delivery fields (no restaurant version)."""
        return orders_with_delivery(self.resolved_orders[0], self.chosen_deliveries)

    @cached_property
    def courier_orders(self) -> DataFrame:
        """dim_orders rows with a courier: order_key, order_status, ts, courier_id,
        rate, sum, tip_sum.  Every loadable order resolves to exactly one
        restaurant version, so the version lookup is not needed here."""
        return (self.orders_delivery.where(F.col("courier_known"))
                .select("order_key", "order_status", "ts", *courier_fields(self.orders_delivery)))

    @cached_property
    def dim_orders(self) -> DataFrame:
        with_version = version_at(self.orders_delivery, self.restaurant_versions)
        return with_version.select("order_key", "order_status", "user_id", "restaurant_id",
                                   "restaurant_active_from", "ts", *courier_fields(with_version))

    # bonus events
    @cached_property
    def bonus_transactions(self) -> DataFrame:
        return parse_bonus_transactions(self.src.outbox)

    @cached_property
    def resolved_events(self) -> DataFrame:
        """Well-formed transactions with the account's order-system user and a
        flag telling whether that user is a known user document."""
        ok = self.bonus_transactions.where(F.col("status") == "ok")
        accounts = self.src.bonus_users.select(F.col("id").alias("user_id"), "order_user_id")
        users = (self.src.user_docs.select(F.col("_id").alias("order_user_id")).distinct()
                 .withColumn("__known", F.lit(True)))
        known = accounts.join(users.hint("merge"), "order_user_id", "left")
        return (ok.join(known.hint("merge"), "user_id", "left")
                .withColumn("user_resolved", F.coalesce("__known", F.lit(False))).drop("__known"))

    @cached_property
    def event_orders(self) -> DataFrame:
        """Resolved events with their order when it matches (same order, same user)."""
        ev = self.resolved_events.where(F.col("user_resolved"))
        orders = self.dim_orders.select(F.col("order_key").alias("order_id"),
                                        F.col("user_id").alias("order_user_id"),
                                        F.col("restaurant_id").alias("order_restaurant_id"),
                                        F.col("restaurant_active_from").alias("order_active_from"),
                                        F.col("ts").alias("order_ts"), "order_status",
                                        F.lit(True).alias("matched"))
        return (ev.join(orders.hint("merge"), ["order_id", "order_user_id"], "left")
                .withColumn("matched", F.coalesce("matched", F.lit(False))))

    @cached_property
    def matched_lines(self) -> DataFrame:
        """Payment lines of matched events, typed, with the order's restaurant and time."""
        ev = self.event_orders.where(F.col("matched"))
        return explode_lines(ev, ["event_id", "event_ts", "event_value", "order_id", "order_status",
                                  "order_restaurant_id", "order_active_from", "order_ts"])

    @cached_property
    def lines_with_open_product(self) -> DataFrame:
        """Matched lines with the open version of their product in the order's
        restaurant (product_active_from NULL when there is none)."""
        products = self.open_products.select(
            F.col("restaurant_id").alias("order_restaurant_id"), "product_id",
            F.col("active_from").alias("product_active_from"))
        return self.matched_lines.join(products.hint("merge"), ["order_restaurant_id", "product_id"], "left")

    @cached_property
    def fact(self) -> DataFrame:
        return (self.lines_with_open_product.where(F.col("product_active_from").isNotNull())
                .select("event_id", "line_no", F.col("order_id").alias("order_key"), "product_id",
                        "product_active_from", F.col("quantity").alias("count"), "price",
                        F.col("product_cost").alias("total_sum"), "bonus_payment", "bonus_grant"))

    @cached_property
    def sales_lines(self) -> DataFrame:
        """Fact lines with their order's status, restaurant version and time, which the
        match of event and order already found."""
        return self.product_sales_lines.drop("product_id", "count")

    @cached_property
    def product_sales_lines(self) -> DataFrame:
        """The sales lines with their product and quantity."""
        lines = self.lines_with_open_product.where(F.col("product_active_from").isNotNull()).select(
            "event_id", "line_no", F.col("order_id").alias("order_key"), "order_status",
            F.col("order_restaurant_id").alias("restaurant_id"),
            F.col("order_active_from").alias("restaurant_active_from"), F.col("order_ts").alias("ts"),
            F.col("product_cost").alias("total_sum"), "bonus_payment", "bonus_grant", "product_id",
            F.col("quantity").alias("count"))
        names = self.restaurant_versions.select(
            "restaurant_id", F.col("active_from").alias("restaurant_active_from"), "restaurant_name")
        return lines.join(names, ["restaurant_id", "restaurant_active_from"], "left").select(
            "event_id", "line_no", "order_key", "order_status", "restaurant_id",
            "restaurant_active_from", "restaurant_name", "ts",
            F.to_date("ts").alias("settlement_date"), "total_sum", "bonus_payment", "bonus_grant",
            "product_id", "count")
