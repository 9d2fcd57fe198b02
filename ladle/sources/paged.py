"""The delivery service's paged JSON feed as a Spark data source.

The service lists records sorted by id in pages of ``limit`` rows at an
``offset``, optionally restricted to a time slice ``[from, to)``, and gives no
total.  The source reads it in parallel on executors: partition ``i`` of
``n`` (per time slice) fetches pages ``i, i+n, i+2n, ...`` until it meets an
empty page.  Every request has a timeout, and any error status or unreadable
body fails the task (which Spark retries) -- an error is never mistaken for
the end of the listing.

The request URL comes from a template with ``{limit}``, ``{offset}``,
``{from}`` and ``{to}`` placeholders, so the same reader serves ``https://``
endpoints and ``file://`` page archives.  Extra headers (an API key, say)
are passed as the JSON option ``headers``.
"""

from __future__ import annotations

import datetime as dt
import json
import urllib.request
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from ladle.schemas import FEED_PAGE_ROWS


class FeedPartition(InputPartition):
    def __init__(self, stride_start: int, stride: int, slice_from: str, slice_to: str):
        self.stride_start = stride_start
        self.stride = stride
        self.slice_from = slice_from
        self.slice_to = slice_to


class FeedError(RuntimeError):
    """A page request failed or returned something other than a JSON array."""


def fetch_page(url: str, headers: dict[str, str], timeout: float) -> list:
    request = urllib.request.Request(url, headers=headers)
    with urllib.request.urlopen(request, timeout=timeout) as response:
        status = getattr(response, "status", None)
        if status is not None and status >= 400:
            raise FeedError(f"{url}: HTTP {status}")
        body = json.loads(response.read().decode("utf-8"), parse_float=Decimal)
    if not isinstance(body, list):
        raise FeedError(f"{url}: expected a JSON array")
    return body


def _converter(dtype):
    """JSON value to the Python value Spark expects for a field type."""
    def none_or(f):
        return lambda v: None if v is None else f(v)
    if isinstance(dtype, T.DecimalType):
        return none_or(lambda v: Decimal(str(v)))
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return none_or(lambda v: dt.datetime.fromisoformat(str(v)))
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        return none_or(int)
    if isinstance(dtype, T.StringType):
        return none_or(str)
    return lambda v: v


class PagedFeedReader(DataSourceReader):
    def __init__(self, options: dict[str, str], schema):
        self.template = options["url"]
        self.limit = int(options.get("page_size", FEED_PAGE_ROWS))
        self.parallel = int(options.get("parallel", 4))
        self.timeout = float(options.get("timeout", 30))
        self.headers = json.loads(options.get("headers", "{}"))
        self.slices = json.loads(options.get("slices", '[["", ""]]'))
        self.fields = [f.name for f in schema.fields]
        self.convert = [_converter(f.dataType) for f in schema.fields]
        self.rename = json.loads(options.get("rename", "{}"))

    def partitions(self):
        return [FeedPartition(i, self.parallel, lo, hi)
                for lo, hi in self.slices for i in range(self.parallel)]

    def read(self, partition: FeedPartition):
        source_names = {self.rename.get(f, f): f for f in self.fields}
        page = partition.stride_start
        while True:
            url = self.template.format(limit=self.limit, offset=page * self.limit,
                                       **{"from": partition.slice_from, "to": partition.slice_to})
            rows = fetch_page(url, self.headers, self.timeout)
            if not rows:
                return
            for record in rows:
                values = {source_names.get(k, k): v for k, v in record.items()}
                yield tuple(conv(values.get(f)) for f, conv in zip(self.fields, self.convert))
            page += partition.stride


class PagedFeedSource(DataSource):
    """``spark.read.format("paged_feed")``: a paged JSON listing."""

    @classmethod
    def name(cls) -> str:
        return "paged_feed"

    def schema(self):
        return self.options["schema"]

    def reader(self, schema):
        return PagedFeedReader(self.options, schema)


def register(spark: SparkSession) -> None:
    spark.dataSource.register(PagedFeedSource)


def read_feed(spark: SparkSession, url: str, schema: str, *, page_size: int = FEED_PAGE_ROWS,
              parallel: int = 4, timeout: float = 30.0, slices: list[tuple[str, str]] | None = None,
              rename: dict[str, str] | None = None, headers: dict[str, str] | None = None) -> DataFrame:
    """Read a paged listing as a DataFrame of ``schema`` (a DDL string)."""
    register(spark)
    reader = (spark.read.format("paged_feed").option("url", url).option("schema", schema)
              .option("page_size", page_size).option("parallel", parallel)
              .option("timeout", timeout).option("rename", json.dumps(rename or {}))
              .option("headers", json.dumps(headers or {})))
    if slices:
        reader = reader.option("slices", json.dumps([list(s) for s in slices]))
    return reader.schema(schema).load()


COURIER_SCHEMA = "courier_id string, name string"
DELIVERY_SCHEMA = ("order_id string, order_ts timestamp_ntz, delivery_id string, "
                   "courier_id string, address string, delivery_ts timestamp_ntz, rate int, "
                   "sum decimal(14,2), tip_sum decimal(14,2)")


def land_couriers(spark: SparkSession, url: str, root: str, parallel: int = 4,
                  timeout: float = 30.0) -> DataFrame:
    """Page the courier listing and replace the staged couriers with it: one
    row per courier id, the greatest non-null name winning over page overlaps."""
    from pyspark.sql import functions as F
    from ladle.operators.store import StateStore
    raw = read_feed(spark, url, COURIER_SCHEMA, parallel=parallel, timeout=timeout,
                    rename={"courier_id": "_id"})
    staged = raw.groupBy("courier_id").agg(F.max("name").alias("name"))
    return StateStore(spark, root).save("stg_couriers", staged)


def land_deliveries(spark: SparkSession, url: str, slices: list[tuple[str, str]], root: str,
                    parallel: int = 4, timeout: float = 30.0) -> DataFrame:
    """Page delivery records slice by slice and stage one row per delivery id
    (records repeated across slices or pages count once)."""
    from pyspark.sql import functions as F
    from ladle.operators.latest import latest_per_key
    from ladle.operators.store import StateStore
    from ladle.schemas import DELIVERY_COLUMNS
    raw = read_feed(spark, url, DELIVERY_SCHEMA, parallel=parallel, timeout=timeout, slices=slices)
    staged = latest_per_key(raw, ["delivery_id"], [F.col("delivery_ts"), F.col("order_id")],
                            keep=list(DELIVERY_COLUMNS)).select(*DELIVERY_COLUMNS)
    return StateStore(spark, root).save("stg_deliveries", staged)
