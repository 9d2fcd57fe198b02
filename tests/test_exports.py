"""Reading exported text: made-up lines with every difficulty of the two formats."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal as D

import pytest

from ladle.operators.store import StateStore
from ladle.plans.staging import stage_records
from ladle.sources.exports import ExportedSources

OUTBOX = """id,event_ts,event_type,event_value
1,2024-01-02 03:04:05.000007,note,"{""a"": ""x, y""}"
2,2024-01-02 03:04:05,note,"two
lines\r\nand \\ a backslash\\"
3,2024-01-02 03:04:05,note,"  outer spaces "
4,2024-01-02 03:04:05,"",
5,2024-01-02 03:04:05,"Ёлка ""quoted""\",\\N
"""
USERS = ('{"_id":{"$oid":"u1"},"name":" Ann\\n\\"A\\" ","login":"","registration_ts":{"$date":"2024-01-01T00:00:00Z"},'
         '"update_ts":{"$date":"2024-01-02T03:04:05.123456Z"}}\n'
         '{"_id":{"$oid":"u2"},"name":null,"login":"б","registration_ts":null,"update_ts":{"$date":"2024-01-03T00:00:00Z"}}\n')
RESTAURANTS = ('{"_id":{"$oid":"r1"},"name":"Cafe","update_ts":{"$date":"2024-01-02T00:00:00Z"},"menu":['
               '{"_id":{"$oid":"p1"},"name":"Tea","price":20.10}]}\n'
               '{"_id":{"$oid":"r2"},"name":"Shut","update_ts":{"$date":"2024-01-02T00:00:00Z"},"menu":null}\n')


def _folder(**files: str) -> str:
    folder = tempfile.mkdtemp(prefix="ladle-exports-")
    for name, text in files.items():
        with open(os.path.join(folder, name.replace("_dot_", ".")), "w", encoding="utf-8", newline="") as out:
            out.write(text)
    return folder


def test_delimited_text_keeps_every_character(spark):
    rows = ExportedSources(spark, _folder(outbox_dot_csv=OUTBOX)).outbox.orderBy("id").collect()
    assert [r.event_value for r in rows] == ['{"a": "x, y"}', "two\nlines\r\nand \\ a backslash\\", "  outer spaces ",
                                            None, "\\N"]
    assert [r.event_type for r in rows] == ["note", "note", "note", "", 'Ёлка "quoted"']
    assert rows[0].event_ts == dt.datetime(2024, 1, 2, 3, 4, 5, 7)


def test_documents_are_unwrapped_at_every_depth(spark):
    src = ExportedSources(spark, _folder(user_docs_dot_json=USERS, restaurant_docs_dot_json=RESTAURANTS))
    users = {r._id: r for r in src.user_docs.collect()}
    assert users["u1"].name == ' Ann\n"A" ' and users["u1"].login == ""
    assert users["u1"].update_ts == dt.datetime(2024, 1, 2, 3, 4, 5, 123456)
    assert users["u2"].name is None and users["u2"].registration_ts is None
    menus = {r._id: r.menu for r in src.restaurant_docs.collect()}
    assert [tuple(i) for i in menus["r1"]] == [("p1", "Tea", D("20.10"))] and menus["r2"] is None


def test_staged_records_of_exports(spark):
    order = ('{"_id":{"$oid":"o1"},"date":{"$date":"2024-01-01T10:00:00Z"},"update_ts":{"$date":"2024-01-0%dT00:00:00.5Z"},'
             '"final_status":"%s","user":{"id":"u1","name":"Ann"},"restaurant":{"id":"r1"},"order_items":[],"cost":1.00,'
             '"payment":1.00,"bonus_payment":0.00,"bonus_grant":0.00,"statuses":[]}\n')
    folder = _folder(user_docs_dot_json=USERS, restaurant_docs_dot_json=RESTAURANTS, outbox_dot_csv=OUTBOX,
                     order_docs_dot_json=order % (1, "OPEN") + order % (2, "CLOSED"))
    rows = stage_records(ExportedSources(spark, folder), StateStore(spark, tempfile.mkdtemp(prefix="ladle-st-"))).collect()
    assert sorted((r.source, r.object_id) for r in rows) == [
        ("orders", "o1"), *[("outbox", str(i)) for i in range(1, 6)], ("restaurants", "r1"), ("restaurants", "r2"),
        ("users", "u1"), ("users", "u2")]
    (order,) = [r for r in rows if r.source == "orders"]
    assert '"final_status":"CLOSED"' in order.object_value and '"_id":"o1"' in order.object_value
    assert order.update_ts == dt.datetime(2024, 1, 2, 0, 0, 0, 500000)


def test_a_broken_line_stops_the_job(spark):
    with pytest.raises(Exception, match="(?i)malformed"):
        ExportedSources(spark, _folder(user_docs_dot_json=USERS + '{"_id":{"$oid"\n')).user_docs.collect()
