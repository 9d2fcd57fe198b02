"""Control totals: every bonus transaction accounted for, from the outbox to the settlement."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from ladle.functions.money import amount
from ladle.operators.incremental import closed_days
from ladle.plans.dimensions import event_rejects
from ladle.plans.model import Model, explode_lines
from ladle.plans.settlement import DEFAULT_TODAY
from ladle.schemas import BONUS_TRANSACTION, CLOSED
from ladle.sources.tables import Sources


def event_outcomes(m: Model, today: dt.date) -> DataFrame:
    """What became of each transaction: rejected, pending, settled or unsettled."""
    rejected = event_rejects(m).where(F.col("line_no").isNull()).select(
        "event_id", F.lit("rejected").alias("outcome"))
    settled = (F.col("order_status") == F.lit(CLOSED)) & closed_days(F.col("order_ts"), None, today)
    judged = m.event_orders.select("event_id", F.when(~F.col("matched"), "pending").when(
        settled, "settled").otherwise("unsettled").alias("outcome"))
    return rejected.unionByName(judged)


def control_totals(arrived: DataFrame, outcomes: DataFrame, payload_lines: DataFrame,
                   fact: DataFrame) -> DataFrame:
    """Events and amounts per month of arrival and outcome.

    ``arrived`` (event_id, event_ts) is what the source sent; ``outcomes`` (event_id,
    outcome), ``payload_lines`` (event_id, product_cost) and ``fact`` (event_id,
    total_sum) are what the jobs made of it.  The plan fails if an event has no outcome
    or more than one, or if a job's row belongs to no event that arrived once.
    All four are added up per event in one shuffle, without a join.
    """
    fields = {"event_ts": "timestamp_ntz", "outcome": "string", "product_cost": "decimal(14,2)",
              "total_sum": "decimal(14,2)"}
    entries = None
    for df in (arrived, outcomes, payload_lines, fact):
        part = df.select("event_id", *[(F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c)
                                       for c, t in fields.items()])
        entries = part if entries is None else entries.unionByName(part)
    events = entries.groupBy("event_id").agg(
        F.count("event_ts").alias("arrivals"), F.max("event_ts").alias("event_ts"),
        F.count("outcome").alias("outcomes"), F.max("outcome").alias("outcome"),
        F.sum("product_cost").alias("payload"), F.sum("total_sum").alias("loaded"))
    broken = F.raise_error(F.format_string("bonus event %s: %d arrivals, %d outcomes", F.col("event_id").cast("string"),
                                           "arrivals", "outcomes"))
    outcome = F.when((F.col("arrivals") == 1) & (F.col("outcomes") == 1), F.col("outcome")).otherwise(broken)
    total = lambda c: amount(F.coalesce(F.sum(c), F.lit(0)))
    return (events.groupBy(F.year("event_ts").alias("year"), F.month("event_ts").alias("month"),
                           outcome.alias("outcome"))
            .agg(F.count("*").alias("events"), total("payload").alias("payload_sum"),
                 total("loaded").alias("fact_sum"))
            .withColumn("missing_sum", amount(F.col("payload_sum") - F.col("fact_sum"))))


def sales_control_totals(spark: SparkSession, source_dir: str, today: dt.date = DEFAULT_TODAY) -> DataFrame:
    """Bonus transactions by month and outcome, with the amounts they carry and those the fact holds."""
    m = Model(Sources(spark, source_dir))
    arrived = m.src.outbox.where(F.col("event_type") == F.lit(BONUS_TRANSACTION)).select(
        F.col("id").alias("event_id"), "event_ts")
    payload_lines = explode_lines(m.bonus_transactions.where(F.col("status") == "ok"), ["event_id"])
    return control_totals(arrived, event_outcomes(m, today), payload_lines, m.fact)
