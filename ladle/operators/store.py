"""Writing table states between runs.

A job that keeps state (a dimension, a mart, a cursor table, a pending list)
writes each next state to a new folder and reads it back, which both cuts
the plan's lineage and survives lost executors: later runs read files, not a
recomputation.  A version counts once its manifest entry is written, after
its data; a job restarted after a crash reads the last committed version of
each table and never sees a half-written one.  Folders live under the
session's checkpoint root.
"""

from __future__ import annotations

import threading
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

_MANIFEST_SCHEMA = "name string, path string, seq long"


class StateStore:
    """Versioned table states of one job, under a folder of its own."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._latest: dict[str, tuple[int, str]] = {}
        self._pending: list[tuple[str, str, int]] = []
        self._seq = 0
        self._lock = threading.Lock()
        self._recover()

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        fs = hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(hadoop_path)

    def _recover(self) -> None:
        """Read the manifest of an earlier run of the same job, if any."""
        manifest = f"{self.root}/_manifest"
        if not self._exists(manifest):
            return
        rows = self.spark.read.parquet(manifest).groupBy("name").agg(
            F.max(F.struct("seq", "path")).alias("m")).collect()
        for r in rows:
            self._latest[r["name"]] = (r["m"]["seq"], r["m"]["path"])
            self._seq = max(self._seq, r["m"]["seq"])

    def save(self, name: str, df: DataFrame, defer: bool = False) -> DataFrame:
        """Write a table state and return it read back from its files.

        The state is committed at once, or with ``defer`` at the next
        :meth:`commit`, so that several tables of one step become visible to
        a restarted job together, after all of their data is written.
        """
        with self._lock:
            self._seq += 1
            seq = self._seq
        path = f"{self.root}/{name}/v{seq:06d}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
        with self._lock:
            self._pending.append((name, path, seq))
            self._latest[name] = (seq, path)
        if not defer:
            self.commit()
        return self.spark.read.schema(df.schema).parquet(path)

    def keep(self, df: DataFrame) -> DataFrame:
        """Write rows that several tables are made from, so that they are worked out once,
        and return them read back.  They are no table's state: a restarted job writes them again."""
        path = f"{self.root}/_kept/{uuid.uuid4().hex}"
        df.write.option("compression", "zstd").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def commit(self) -> None:
        """Record every saved-but-uncommitted state in the manifest."""
        with self._lock:
            entries, self._pending = self._pending, []
        if entries:
            self.spark.createDataFrame(entries, _MANIFEST_SCHEMA) \
                .coalesce(1).write.mode("append").parquet(f"{self.root}/_manifest")

    def get(self, name: str) -> DataFrame | None:
        """The last committed state of a table, or None before its first save."""
        if name not in self._latest:
            return None
        return self.spark.read.parquet(self._latest[name][1])

    def get_all(self, names: list[str]) -> DataFrame | None:
        """The rows of several tables of one schema, read as one; None without tables."""
        return self.spark.read.parquet(*[self._latest[n][1] for n in names]) if names else None

    def names(self) -> list[str]:
        return sorted(self._latest)
