"""Physical plan checks: no Python in the hot path, no cartesian products,
filters reaching the Parquet scan."""

from __future__ import annotations

import datetime as dt

import pytest

from ladle.plans import controls, cursors, dimensions, ledger, settlement


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [ledger.courier_ledger, settlement.settlement_report,
                                   dimensions.fact_product_sales, dimensions.dim_orders,
                                   dimensions.dim_products])
def test_no_python_or_cartesian(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_cursor_filter_is_pushed_to_the_scan(spark, sf001):
    plan = _plan(cursors.changed_since(spark, sf001))
    assert "PushedFilters: [IsNotNull(update_ts), GreaterThan(update_ts" in plan


def test_ledger_reads_only_needed_columns(spark, sf001):
    plan = _plan(ledger.courier_ledger(spark, sf001))
    assert "order_items" not in plan and "statuses" not in plan


def test_payloads_are_parsed_once_and_not_in_the_scan(spark, sf001):
    # A filter on a field read from the payload must not be inlined below the
    # parse: that would parse every payload twice.
    plan = _plan(dimensions.fact_product_sales(spark, sf001))
    assert plan.count("parseJson") == 1, plan
    scan_side = [line for line in plan.splitlines() if "Filter" in line and "event_type" in line]
    assert scan_side and all("parseJson" not in line for line in scan_side)


def _broadcast(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if "BroadcastHashJoin" in line]


@pytest.mark.parametrize("key", ["order_id", "user_id"])
def test_pending_list_broadcasts_no_growing_table(spark, sf001, key):
    assert not [j for j in _broadcast(_plan(dimensions.pending_bonus_events(spark, sf001))) if key in j]


def test_control_totals_broadcast_no_growing_table(spark, sf001):
    joins = _broadcast(_plan(controls.sales_control_totals(spark, sf001)))
    assert not [j for j in joins if "user_id" in j or "order_id" in j or "product_id" in j]
