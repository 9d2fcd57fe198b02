"""Streaming ingestion (restart, replayed batches) and the paged feed reader."""

from __future__ import annotations

import json
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from ladle.sources.paged import FeedError, land_couriers, read_feed
from ladle.sources.tables import read_source


def _split_outbox(spark, source, folder, parts=4):
    """Land the outbox as several files in id order, as a stream would receive them."""
    outbox = read_source(spark, source, "outbox").orderBy("id").toPandas()
    size = -(-len(outbox) // parts)
    for i in range(parts):
        chunk = outbox.iloc[i * size:(i + 1) * size]
        spark.createDataFrame(chunk, read_source(spark, source, "outbox").schema) \
            .coalesce(1).write.parquet(os.path.join(folder, f"tmp{i}"))
        part = [f for f in os.listdir(os.path.join(folder, f"tmp{i}")) if f.endswith(".parquet")][0]
        os.rename(os.path.join(folder, f"tmp{i}", part), os.path.join(folder, f"outbox{i:03d}.parquet"))


def _pages(folder, records, size):
    os.makedirs(folder, exist_ok=True)
    for start in range(0, len(records) + 4 * size, size):
        with open(os.path.join(folder, f"{start}.json"), "w") as f:
            json.dump(records[start:start + size], f)


def test_paged_reader_reads_every_page_in_parallel(spark):
    folder = tempfile.mkdtemp(prefix="ladle-pages-")
    # 101 couriers and one repeated across a page edge, as overlapping pages give.
    records = [{"_id": f"c{i:03d}", "name": f"N{i}"} for i in range(101)] + [{"_id": "c050", "name": "N50"}]
    _pages(folder, records, 50)
    raw = read_feed(spark, "file://" + folder + "/{offset}.json", "courier_id string, name string",
                    parallel=3, rename={"courier_id": "_id"})
    assert raw.count() == 102
    landed = land_couriers(spark, "file://" + folder + "/{offset}.json",
                           tempfile.mkdtemp(prefix="ladle-land-"), parallel=3)
    assert landed.count() == 101


def test_paged_reader_fails_on_a_missing_page(spark):
    folder = tempfile.mkdtemp(prefix="ladle-pages-")
    with open(os.path.join(folder, "0.json"), "w") as f:
        json.dump([{"_id": "c1", "name": "A"}], f)
    df = read_feed(spark, "file://" + folder + "/{offset}.json", "courier_id string, name string",
                   parallel=1, rename={"courier_id": "_id"})
    with pytest.raises(Exception):
        df.collect()


def test_fetch_rejects_non_array(tmp_path):
    from ladle.sources.paged import fetch_page
    p = tmp_path / "0.json"
    p.write_text('{"error": "quota"}')
    with pytest.raises(FeedError):
        fetch_page("file://" + str(p), {}, 5)
