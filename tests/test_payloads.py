"""Typed reading of bonus payloads, including malformed ones (made up for the test)."""

from __future__ import annotations

from decimal import Decimal as D

from ladle.plans.model import explode_lines, parse_bonus_transactions

PAYLOADS = [
    (1, '{"user_id": 7, "order_id": "o1", "order_date": "2024-01-02 03:04:05", '
        '"product_payments": [{"product_id": "p", "product_name": "Пирог", "price": 990.0, '
        '"quantity": 2, "product_cost": 1980.10, "bonus_payment": 0, "bonus_grant": "5"}]}'),
    (2, '{"user_id": 7, "order_id": "o1", "product_payments": [{"product_id": "p", "price": 1'),
    (3, '{"user_id": 7.0, "order_id": "o1", "product_payments": []}'),
    (4, '{"user_id": 7, "order_id": 12, "product_payments": []}'),
    (5, '[1, 2]'),
    (6, '{"user_id": 7, "order_id": "o1", "order_date": "02.01.2024", "product_payments": {}}'),
    (7, '{"user_id": 8, "order_id": "o2", "order_date": "2024-13-40 00:00:00", "product_payments": []}'),
]


def _outbox(spark):
    return spark.createDataFrame(
        [(i, None, "bonus_transaction", v) for i, v in PAYLOADS] + [(99, None, "user_rank", "{}")],
        "id long, event_ts timestamp_ntz, event_type string, event_value string")


def test_statuses_and_fields(spark):
    rows = {r["event_id"]: r for r in parse_bonus_transactions(_outbox(spark)).collect()}
    assert set(rows) == {1, 2, 3, 4, 5, 6, 7}
    assert rows[1]["status"] == "ok" and rows[1]["n_lines"] == 1
    assert str(rows[1]["order_date"]) == "2024-01-02 03:04:05"
    assert rows[2]["status"] == "bad_json"
    assert rows[3]["status"] == "missing_field" and rows[3]["user_id"] is None
    assert rows[4]["status"] == "missing_field" and rows[4]["order_id"] is None
    assert rows[5]["status"] == "bad_json"
    assert rows[6]["status"] == "missing_field" and rows[6]["n_lines"] is None
    assert rows[6]["order_date"] is None
    assert rows[7]["status"] == "ok" and rows[7]["order_date"] is None and rows[7]["n_lines"] == 0


def test_lines_are_exact(spark):
    ok = parse_bonus_transactions(_outbox(spark)).where("status = 'ok'")
    lines = explode_lines(ok, ["event_id"]).collect()
    assert len(lines) == 1
    line = lines[0]
    assert line["line_no"] == 1 and line["product_name"] == "Пирог"
    assert line["price"] == D("990.00") and line["product_cost"] == D("1980.10")
    assert line["bonus_payment"] == D("0.00")
    assert line["bonus_grant"] is None  # a string is not a number
    assert line["quantity"] == 2
