"""The payout audit agrees with both ledgers it sets side by side."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ladle.plans import ledger
from tests.conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_payout_audit_matches_both_ledgers(spark, folder):
    src = os.path.join(data_root(), folder)
    audit = ledger.courier_payout_audit(spark, src)
    spec = ledger.courier_ledger(spark, src).select(
        *ledger.PERIOD, F.col("courier_order_sum").alias("spec"), F.col("orders_count").alias("n"))
    gap = ledger.courier_ledger_legacy_gap(spark, src).select(
        *ledger.PERIOD, F.col("courier_order_sum").alias("gap"))
    key = [F.col(f"a.{c}").eqNullSafe(F.col(f"s.{c}")) for c in ledger.PERIOD]
    joined = audit.alias("a").join(spec.alias("s"), key, "full_outer")
    rows = joined.collect()
    assert rows and all(r["payout_specified"] == r["spec"] and r["orders_count"] == r["n"]
                        for r in rows)
    gkey = [F.col(f"a.{c}").eqNullSafe(F.col(f"g.{c}")) for c in ledger.PERIOD]
    grows = audit.alias("a").join(gap.alias("g"), gkey, "full_outer").collect()
    assert len(grows) == len(rows)
    for r in grows:
        assert r["payout_legacy_gap"] == r["gap"]
        expected = (r["payout_specified"] or 0) - (r["payout_legacy_gap"] or 0)
        assert r["payout_difference"] == expected
        assert (r["orders_unpaid_by_gap"] > 0) <= (r["payout_difference"] != 0)
