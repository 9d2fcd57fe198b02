"""Dimension and fact jobs over whole source tables, with their side outputs
(set-aside orders, pending and rejected bonus events, delistings)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from ladle.operators.asof import version_in_force
from ladle.operators.latest import latest_order_versions
from ladle.operators.keys import assign_keys
from ladle.plans.model import (Model, build_dim_couriers, build_dim_products,
                               build_dim_restaurants, build_dim_timestamps, build_dim_users,
                               explode_lines, product_history, restaurant_changes)
from ladle.schemas import FINAL_STATUSES
from ladle.sources.tables import Sources


def pending_events(m: Model) -> DataFrame:
    """Well-formed, resolved transactions whose order does not match yet, with why."""
    ev = m.event_orders.where(~F.col("matched"))
    latest = latest_order_versions(m.src.order_docs, keep=["final_status"]).select(
        F.col("_id").alias("order_id"), F.col("final_status").alias("__status"),
        F.lit(True).alias("__known"))
    loaded = m.dim_orders.select(F.col("order_key").alias("order_id"), F.lit(True).alias("__loaded"))
    j = ev.join(latest.hint("merge"), "order_id", "left").join(loaded.hint("merge"), "order_id", "left")
    reason = (F.when(F.col("__known").isNull(), F.lit("order_unknown"))
              .when(~F.coalesce(F.col("__status").isin(*FINAL_STATUSES), F.lit(False)),
                    F.lit("order_not_final"))
              .when(F.col("__loaded").isNull(), F.lit("order_unresolved"))
              .otherwise(F.lit("user_mismatch")))
    return j.select("event_id", "event_ts", F.col("order_id").alias("order_key"), "user_id",
                    reason.alias("reason"))


def event_rejects(m: Model) -> DataFrame:
    """Transactions and lines that cannot be loaded, each with a reason.

    Event rows (line_no NULL): 'bad_json', 'missing_field', 'unknown_user'.
    Line rows: 'unknown_product' when the product has no open version in the
    order's restaurant.
    """
    bad = m.bonus_transactions.where(F.col("status") != "ok").select(
        "event_id", F.lit(None).cast("int").alias("line_no"), F.col("status").alias("reason"),
        "event_value")
    unknown_user = m.resolved_events.where(~F.col("user_resolved")).select(
        "event_id", F.lit(None).cast("int").alias("line_no"), F.lit("unknown_user").alias("reason"),
        "event_value")
    unknown_product = m.lines_with_open_product.where(F.col("product_active_from").isNull()).select(
        "event_id", "line_no", F.lit("unknown_product").alias("reason"), "event_value")
    return bad.unionByName(unknown_user).unionByName(unknown_product)


def lines_as_of(m: Model) -> DataFrame:
    """Matched lines bound to the product version valid at the order time
    (version_from NULL when none was valid then)."""
    v = m.product_versions.select("restaurant_id", "product_id",
                                  F.col("active_from").alias("version_from"), "active_to")
    bound = version_in_force(m.matched_lines, v, ["order_restaurant_id", "product_id"],
                             ["restaurant_id", "product_id"], at="order_ts",
                             start="version_from", end="active_to", values=[])
    return bound.select(
        "event_id", "line_no", F.col("order_id").alias("order_key"), "product_id", "order_ts",
        "version_from", F.col("product_cost").alias("total_sum"), "bonus_payment", "bonus_grant",
        "event_value")


# ------------------------------------------------------------ entry points


def dim_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-1 user dimension with stable surrogate ids."""
    return build_dim_users(Sources(spark, source_dir).user_docs).drop("update_ts")


def dim_couriers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-1 courier dimension from the full courier listing."""
    return build_dim_couriers(Sources(spark, source_dir).courier_feed)


def dim_restaurants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-2 restaurant dimension: a version per name change."""
    return build_dim_restaurants(Sources(spark, source_dir).restaurant_docs)


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-2 product dimension from menu snapshots."""
    return build_dim_products(Sources(spark, source_dir).restaurant_docs)


def dim_timestamps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar dimension of final orders' placement times."""
    return build_dim_timestamps(Model(Sources(spark, source_dir)).latest_orders)


def dim_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Final orders resolved to user, restaurant version, time and delivery."""
    return Model(Sources(spark, source_dir)).dim_orders


def fact_product_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per payment line of each matched bonus transaction."""
    return Model(Sources(spark, source_dir)).fact


def pending_bonus_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bonus transactions waiting for their order, with the reason."""
    return pending_events(Model(Sources(spark, source_dir)))


def bonus_event_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantined bonus transactions and lines."""
    return event_rejects(Model(Sources(spark, source_dir)))


def product_version_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sale lines bound to the product version valid when the order was placed."""
    return lines_as_of(Model(Sources(spark, source_dir))).select(
        "event_id", "line_no", "order_key", "product_id", "order_ts", "version_from")


def orders_missing_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Final orders that load without courier data, and why."""
    od = Model(Sources(spark, source_dir)).orders_delivery
    missing = od.where(~F.coalesce(F.col("courier_known"), F.lit(False)))
    return missing.select(
        "order_key", "order_status",
        F.when(F.col("has_delivery"), F.lit("unknown_courier")).otherwise(F.lit("no_delivery"))
        .alias("reason"),
        F.when(F.col("has_delivery"), F.col("raw_courier_id")).alias("raw_courier_id"))


def parse_bonus_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed fields and a status for every bonus-transaction payload."""
    bt = Model(Sources(spark, source_dir)).bonus_transactions
    return bt.select("event_id", "event_ts", "status", "user_id", "order_id", "order_date",
                     "n_lines")


def explode_payment_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """One typed row per payment line of each well-formed transaction."""
    ok = Model(Sources(spark, source_dir)).bonus_transactions.where(F.col("status") == "ok")
    return explode_lines(ok, ["event_id"])


def explode_menu_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per listed product per distinct restaurant document version."""
    docs = Sources(spark, source_dir).restaurant_docs.distinct()
    return docs.select(F.col("_id").alias("restaurant_id"), "update_ts",
                       F.col("name").alias("restaurant_name"),
                       F.posexplode("menu").alias("__pos", "__m")).select(
        "restaurant_id", "update_ts", "restaurant_name",
        (F.col("__pos") + 1).cast("int").alias("position"),
        F.col("__m._id").alias("product_id"), F.col("__m.name").alias("product_name"),
        F.col("__m.price").alias("product_price"))


def detect_restaurant_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each restaurant version classified as new, changed or unchanged by name."""
    from pyspark.sql import Window
    ch = restaurant_changes(Sources(spark, source_dir).restaurant_docs)
    w = Window.partitionBy("restaurant_id").orderBy("update_ts")
    marked = ch.withColumn("__prev", F.lag(F.struct("restaurant_name")).over(w))
    prev = F.col("__prev")
    change = (F.when(prev.isNull(), F.lit("new"))
              .when(~F.struct("restaurant_name").eqNullSafe(prev), F.lit("changed"))
              .otherwise(F.lit("unchanged")))
    return marked.select("restaurant_id", "update_ts", "restaurant_name", change.alias("change"))


def delisted_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every time a product leaves its restaurant's menu."""
    _versions, closings = product_history(Sources(spark, source_dir).restaurant_docs)
    return closings.select("restaurant_id", "product_id", "closed_at",
                           F.col("product_name").alias("last_name"),
                           F.col("product_price").alias("last_price"))


def resolve_bonus_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each bonus account with its order-system user and sharing count."""
    src = Sources(spark, source_dir)
    users = (src.user_docs.select(F.col("_id").alias("order_user_id")).distinct()
             .withColumn("user_found", F.lit(True)))
    shared = src.bonus_users.groupBy("order_user_id").agg(
        F.count(F.lit(1)).alias("accounts_per_user"))
    return (src.bonus_users.join(users, "order_user_id", "left")
            .join(shared, "order_user_id", "left")
            .select(F.col("id").alias("bonus_user_id"), "order_user_id",
                    F.coalesce("user_found", F.lit(False)).alias("user_found"),
                    "accounts_per_user"))


def assign_surrogate_keys(spark: SparkSession, source_dir: str,
                          split: dt.datetime = dt.datetime(2024, 1, 1)) -> DataFrame:
    """Users keyed in two loads: those seen before ``split``, then all."""
    from ladle.functions.calendar import ts_literal
    docs = Sources(spark, source_dir).user_docs
    first = docs.where(F.col("update_ts") < ts_literal(split)).select(
        F.col("_id").alias("user_id")).distinct()
    first_ids = assign_keys(first, None, ["user_id"])
    everyone = docs.select(F.col("_id").alias("user_id")).distinct()
    return assign_keys(everyone, first_ids, ["user_id"]).select("user_id", "id")


def orders_set_aside(spark: SparkSession, source_dir: str) -> DataFrame:
    """Final orders kept out of the order dimension because their user or
    restaurant document is unknown, with the reason."""
    _loadable, aside = Model(Sources(spark, source_dir)).resolved_orders
    return aside.select("order_key", "order_status", "user_id", "restaurant_id", "ts", "reason")


def rejected_menu_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Restaurant document versions kept out of the product history: NULL menus."""
    from ladle.plans.model import rejected_menus
    return rejected_menus(Sources(spark, source_dir).restaurant_docs).select(
        F.col("_id").alias("restaurant_id"), "update_ts", F.col("name").alias("restaurant_name"))
