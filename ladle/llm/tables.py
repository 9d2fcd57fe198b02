"""Helpers shared by the corpus operators: intermediate tables and bounded broadcasts."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ladle.operators import running
from ladle.session import checkpoint_root

SLICE_BYTES = 1 << 21


def work_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the shared checkpoint folder, deleted when the session's JVM ends."""
    path = f"{checkpoint_root(spark)}/ladle-llm/{name}-{uuid.uuid4().hex}"
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    store = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    store.mkdirs(target)
    store.deleteOnExit(target)
    return path


def settle(df: DataFrame, name: str, group_rows: int | None = None) -> DataFrame:
    """Write a table to the shared folder and read it back.

    Cuts lineage, so a lost executor costs no recomputation of earlier steps,
    and gives the planner the table's true size for later joins.  Tasks hold a row
    group at a time when they write and read; ``group_rows`` bounds it for tables
    whose rows are megabytes each.
    """
    path = f"{work_folder(df.sparkSession, name)}/table"
    writer = df.write.option("compression", "zstd")
    if group_rows:
        writer = writer.option("parquet.block.row.count.limit", group_rows)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def running_totals(df: DataFrame, order: list[Column], values: dict[str, Column], name: str) -> DataFrame:
    """Each row with the sum of each value over all rows before it in the given order; stored as a settled table."""
    return running.running_totals(df, order, values, lambda placed: settle(placed, name))


def small_side(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark a settled table for broadcast if it has at most max_rows rows; else leave it to a shuffle join."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def slices(batch: pa.RecordBatch, most_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in parts of at most most_bytes; a longer row is a part of its own."""
    if len(batch) <= 1 or batch.nbytes <= most_bytes:
        yield batch
        return
    half = len(batch) // 2
    yield from slices(batch.slice(0, half), most_bytes)
    yield from slices(batch.slice(half), most_bytes)


def map_batches(df: DataFrame, make: Callable[[pa.RecordBatch], pa.Table | pa.RecordBatch | None],
                schema: str, most_bytes: int = SLICE_BYTES) -> DataFrame:
    """Apply a function to the Arrow batches of a DataFrame, cut to most_bytes each.

    Kernels need many times the memory of their texts, so a part's size bounds a worker's memory.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, most_bytes):
                made = make(part)
                if made is not None:
                    yield from made.to_batches() if isinstance(made, pa.Table) else [made]

    return df.mapInArrow(run, schema)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The text of a vocabulary file in folder (default: the folder that TOKENIZER_DIR names).

    Read once, where the job is planned, and sent with the tasks: the file is a
    fixed megabyte or two, and executors need no copy of their own.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as source:
        return source.read()
