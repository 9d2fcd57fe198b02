"""The settlement book: refreshes from new rows only, against full builds."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ladle.plans.settlement import build_settlement, settlement_refresh, settlement_report
from ladle.plans.model import Model
from ladle.plans.settlement_book import SettlementBook
from ladle.sources.tables import Sources
from tests.compare import spark_rows
from tests.test_multirun import _made_up_sources


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_refresh_equals_full_build(spark, folder):
    src = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert spark_rows(settlement_refresh(spark, src)) == spark_rows(settlement_report(spark, src))


def test_many_refreshes_equal_one_build_and_survive_restarts(spark, sf0001):
    src, root, since = Sources(spark, sf0001), tempfile.mkdtemp(prefix="ladle-book-"), None
    for until in (dt.date(2023, 9, 1), dt.date(2023, 12, 15), dt.date(2024, 3, 1), dt.date(2024, 7, 1)):
        low = dt.datetime.combine(since or dt.date(1900, 1, 1), dt.time())
        high = dt.datetime.combine(until, dt.time())
        arrived = src.override(
            order_docs=src.order_docs.where((F.col("update_ts") >= F.lit(low)) & (F.col("update_ts") < F.lit(high))),
            outbox=src.outbox.where((F.col("event_ts") >= F.lit(low)) & (F.col("event_ts") < F.lit(high))))
        book = SettlementBook(spark, root)  # each refresh in a new session's hands
        book.refresh(arrived, until)
        assert book.window() == (since, until)
        seen = src.override(order_docs=src.order_docs.where(F.col("update_ts") < F.lit(high)),
                            outbox=src.outbox.where(F.col("event_ts") < F.lit(high)))
        expected = spark_rows(build_settlement(Model(seen).sales_lines, until))
        assert spark_rows(book.report()) == expected
        book.refresh(arrived, until)
        assert spark_rows(SettlementBook(spark, root).report()) == expected
        since = until


def test_orders_leave_the_mart_when_they_are_cancelled(spark):
    """Made-up orders: one of two closed orders of a day is cancelled later, then the other."""
    src = Sources(spark, _made_up_sources(spark))
    book = SettlementBook(spark, tempfile.mkdtemp(prefix="ladle-book-"))
    book.refresh(src, dt.date(2024, 1, 10))
    day = lambda: [(r.orders_count, r.orders_total_sum) for r in book.report().where(
        F.col("settlement_date") == F.lit(dt.date(2024, 1, 2))).collect()]
    assert day() == [(2, D("240.0000"))]
    nothing = src.outbox.limit(0)
    for i, (order, left) in enumerate((("o1", [(1, D("120.0000"))]), ("o2", []))):
        late = src.order_docs.where((F.col("_id") == order) & (F.col("final_status") == "CLOSED")).withColumns(
            {"final_status": F.lit("CANCELLED"), "update_ts": F.lit(dt.datetime(2024, 1, 11 + i))})
        book.refresh(src.override(order_docs=late, outbox=nothing), dt.date(2024, 1, 12 + i))
        assert day() == left
