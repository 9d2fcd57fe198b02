"""Approximate reports checked against exact brute force."""

from __future__ import annotations

import math
from ladle.plans.ledger import build_duration_quantiles, delivery_minutes
from ladle.plans.model import staged_deliveries
from ladle.sources.tables import read_source


def test_quantiles_within_rank_error(spark, sf001):
    deliveries = staged_deliveries(read_source(spark, sf001, "delivery_feed"))
    got = {(r["courier_id"], r["year"], r["month"]): r for r in build_duration_quantiles(deliveries).collect()}
    groups = {}
    for r in delivery_minutes(deliveries).collect():
        groups.setdefault((r["courier_id"], r["year"], r["month"]), []).append(r["minutes"])
    for key, values in groups.items():
        values = sorted(v for v in values if v is not None)
        g = got[key]
        n = len(values)
        assert g["n"] == len(groups[key])
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == g[col]]
            assert ranks and min(abs(rk - target) for rk in ranks) <= max(0.01 * n, 0)
