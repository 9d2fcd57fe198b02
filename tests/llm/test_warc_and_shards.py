"""WARC archives as exact round trips, and balanced shards."""

from __future__ import annotations

import hashlib
import zlib
from collections import defaultdict

from ladle.llm import sharding, warc
from tests.llm.rows import documents, empty, odd_documents, prose

PAGES = "page_id long, url string, html string"


def test_archives_round_trip_with_revisits(spark):
    long, copy = "é" * 5000, "<p>" + "same page " * 20
    rows = [(3, "http://a b/\nx", copy), (1, None, copy), (1, None, copy), (2, "u", long), (4, "u", None), (5, "u", ""),
            (6, "u", "tiny"), (7, "u", "tiny"), (8, "u", "WARC/1.1\r\n\r\n\r\nWARC/1.1\r\n"), (None, "u", copy)]
    planned = warc.plan_records(spark.createDataFrame(rows, PAGES))
    chunked = warc.read_archives(warc.write_archives(planned), chunk_bytes=1000)
    stored = defaultdict(list)
    for c in sorted(chunked.where("record_type = 'response'").collect(), key=lambda c: c.chunk):
        stored[c.page_id].append(c)
    assert b"".join(c.data for c in stored["2"]) == long.encode() and len(stored["2"]) == 10
    seen = hashlib.sha256()
    for c in stored["2"]:
        seen.update(c.data)
        assert c.digest_so_far == seen.hexdigest()
    made = {(r.page_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest) for r in
            warc.payloads(chunked).where("intact").collect()}
    expected = set()
    for page, _, html in rows:
        data = (html or "").encode()
        revisit = html == copy and page != 1
        expected.add((None if page is None else str(page), "revisit" if revisit else "response",
                      "1" if revisit else None, len(data), hashlib.sha256(data).hexdigest()))
    assert made == expected
    nothing = warc.write_archives(warc.plan_records(spark.createDataFrame([], PAGES)))
    assert warc.read_archives(nothing).count() == 0


def test_shards_are_balanced_and_keep_groups(spark):
    texts = [prose(i, 5 + i * 37 % 300) for i in range(3000)] + ["a hot text " * 9] * 700
    rows = sharding.assign_shards(documents(spark, texts), 8).collect()
    total, slots, homes = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in rows:
        assert r.size == len(texts[r.doc_id].encode()) + 1 and r.text_crc32 == zlib.crc32(texts[r.doc_id].encode())
        total[r.shard] += r.size
        slots[r.shard].append(r.slot)
        homes[texts[r.doc_id]].add(r.shard)
    assert len(total) == 8 and max(total.values()) <= 1.01 * min(total.values())
    assert all(sorted(s) == [*range(len(s))] for s in slots.values())
    assert all(len(h) == 1 for h in homes.values())


def test_shards_of_odd_rows(spark):
    docs = odd_documents(spark)
    rows = sharding.assign_shards(docs, 3).collect()
    assert len(rows) == docs.count() and len({(r.shard, r.slot) for r in rows}) == len(rows)
    assert sharding.assign_shards(empty(spark)).count() == 0
