"""Control totals: the laws they keep, and the faults that stop them."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ladle.plans.controls import control_totals, sales_control_totals
from ladle.plans.settlement import settlement_report
from ladle.sources.tables import Sources


def test_totals_agree_with_outbox_and_settlement(spark, sf001):
    rows = sales_control_totals(spark, sf001).collect()
    sent = Sources(spark, sf001).outbox.where(F.col("event_type") == "bonus_transaction").count()
    assert sum(r.events for r in rows) == sent
    settled = settlement_report(spark, sf001).agg(F.sum("orders_total_sum")).first()[0]
    assert sum(r.fact_sum for r in rows if r.outcome == "settled") == settled
    assert all(r.fact_sum == 0 for r in rows if r.outcome in ("rejected", "pending"))


@pytest.mark.parametrize("outcomes, costs, fault", [
    ([(1, "settled"), (2, "pending")], [(1, 5)], None),
    ([(1, "settled")], [(1, 5)], "event 2: 1 arrivals, 0 outcomes"),
    ([(1, "settled"), (2, "pending"), (2, "settled")], [], "event 2: 1 arrivals, 2 outcomes"),
    ([(1, "settled"), (2, "pending")], [(3, 5)], "event 3: 0 arrivals, 0 outcomes"),
])
def test_lost_or_doubled_events_fail(spark, outcomes, costs, fault):
    """Made-up events 1 and 2 of one month."""
    arrived = spark.createDataFrame([(i, dt.datetime(2024, 1, i)) for i in (1, 2)], "event_id long, event_ts timestamp_ntz")
    paid = spark.createDataFrame(costs, "event_id long, product_cost int")
    totals = control_totals(arrived, spark.createDataFrame(outcomes, "event_id long, outcome string"), paid,
                            paid.withColumnRenamed("product_cost", "total_sum"))
    if fault:
        with pytest.raises(Exception, match=fault):
            totals.collect()
    else:
        assert {(r.outcome, r.events, int(r.payload_sum), int(r.missing_sum)) for r in totals.collect()} == {
            ("settled", 1, 5, 0), ("pending", 1, 0, 0)}
