"""Each query against an independent DuckDB statement of it, on the sf0.01
tables and on the small folder of odd rows (nulls, repeats, dangling keys)."""

from __future__ import annotations

import os

import pytest

from ladle.plans import controls, cursors, dimensions, duckdb_sql, ledger, settlement, staging
from tests.compare import diff
from tests.conftest import data_root

QUERIES = {
    "courier_ledger": ledger.courier_ledger,
    "courier_ledger_legacy_gap": ledger.courier_ledger_legacy_gap,
    "courier_order_payouts": ledger.courier_order_payouts,
    "courier_tier_distribution": ledger.courier_tier_distribution,
    "courier_monthly_performance": ledger.courier_monthly_performance,
    "settlement_report": settlement.settlement_report,
    "sales_lines_enriched": settlement.sales_lines_enriched,
    "sales_control_totals": controls.sales_control_totals,
    "restaurant_monthly_revenue": settlement.restaurant_monthly_revenue,
    "product_sales_ranking": settlement.product_sales_ranking,
    "bonus_liability_by_month": settlement.bonus_liability_by_month,
    "order_payment_reconciliation": settlement.order_payment_reconciliation,
    "dim_users": dimensions.dim_users,
    "dim_couriers": dimensions.dim_couriers,
    "dim_restaurants": dimensions.dim_restaurants,
    "dim_products": dimensions.dim_products,
    "dim_timestamps": dimensions.dim_timestamps,
    "dim_orders": dimensions.dim_orders,
    "fact_product_sales": dimensions.fact_product_sales,
    "pending_bonus_events": dimensions.pending_bonus_events,
    "bonus_event_rejects": dimensions.bonus_event_rejects,
    "product_version_as_of": dimensions.product_version_as_of,
    "orders_missing_delivery": dimensions.orders_missing_delivery,
    "parse_bonus_events": dimensions.parse_bonus_events,
    "explode_payment_lines": dimensions.explode_payment_lines,
    "explode_menu_items": dimensions.explode_menu_items,
    "detect_restaurant_changes": dimensions.detect_restaurant_changes,
    "delisted_products": dimensions.delisted_products,
    "resolve_bonus_users": dimensions.resolve_bonus_users,
    "stage_bonus_ranks": staging.stage_bonus_ranks,
    "stage_bonus_users": staging.stage_bonus_users,
    "stage_outbox": staging.stage_outbox,
    "stage_couriers": staging.stage_couriers,
    "stage_deliveries": staging.stage_deliveries,
    "drop_boundary_overlap": staging.drop_boundary_overlap,
    "changed_since": cursors.changed_since,
    "bounded_change_batch": cursors.bounded_change_batch,
    "high_water_mark": cursors.high_water_mark,
    "advance_cursors": cursors.advance_cursors,
    "report_frontier": cursors.report_frontier,
    "closed_days_window": cursors.closed_days_window,
    "trailing_months_window": cursors.trailing_months_window,
}


def folders():
    out = [os.path.join(data_root(), "sf0.01")]
    odd = os.path.join(os.path.dirname(data_root().rstrip("/")), "odd")
    for candidate in (os.path.join(data_root(), "odd"), odd):
        if os.path.isdir(candidate):
            out.append(candidate)
            break
    return out


@pytest.mark.parametrize("folder", folders(), ids=os.path.basename)
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_duckdb(spark, name, folder):
    result = QUERIES[name](spark, folder)
    problem = diff(result, folder, getattr(duckdb_sql, name.upper()))
    assert problem == "", problem
