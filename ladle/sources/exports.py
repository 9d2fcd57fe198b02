"""Reading sources that arrive as exported text instead of columnar tables.

A document collection is text with one JSON object a line.  Object ids are
wrapped as ``{"$oid": "..."}`` and times as ``{"$date": "..."}``, in UTC, at any
depth.  A relational table is delimited text with a header, where quoted values
may hold delimiters, line breaks and doubled quotes; nothing between two
delimiters is NULL, and a quoted nothing is empty text.

Both are read with the schema of the columnar table and give the same rows.  A
line or value that does not fit the schema stops the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from ladle.sources.tables import SOURCE_SCHEMAS, Sources

DOCUMENT_TABLES = ("user_docs", "restaurant_docs", "order_docs")
TEXT_FORMAT = {"header": True, "quote": '"', "escape": '"', "lineSep": "\n", "multiLine": True}
NO_VALUE = "\x00null\x00"  # what the reader calls a missing value: text that no value has


def source_schema(name: str) -> T.StructType:
    return T.StructType.fromDDL(SOURCE_SCHEMAS[name])


def _wrapper(name: str, kind: T.DataType) -> str | None:
    """The key that wraps a field's value in an export."""
    if isinstance(kind, (T.TimestampNTZType, T.TimestampType)):
        return "$date"
    return "$oid" if name == "_id" else None


def wrapped_type(kind: T.DataType, name: str = "") -> T.DataType:
    """The type of an exported value whose column has the given type."""
    if wrapper := _wrapper(name, kind):
        return T.StructType([T.StructField(wrapper, T.StringType())])
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, wrapped_type(f.dataType, f.name)) for f in kind])
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(wrapped_type(kind.elementType))
    return kind


def unwrapped(value: Column, kind: T.DataType, name: str = "") -> Column:
    """An exported value as the column's own type."""
    if wrapper := _wrapper(name, kind):
        return value.getField(wrapper).cast(kind)
    if isinstance(kind, T.StructType):
        fields = F.struct(*[unwrapped(value.getField(f.name), f.dataType, f.name).alias(f.name) for f in kind])
        return F.when(value.isNotNull(), fields)
    if isinstance(kind, T.ArrayType):
        return F.transform(value, lambda item: unwrapped(item, kind.elementType))
    return value


def read_documents(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """An exported document collection as a table of the given schema."""
    lines = spark.read.schema(wrapped_type(schema)).json(path, lineSep="\n", mode="FAILFAST")
    return lines.select(*[unwrapped(F.col(f"`{f.name}`"), f.dataType, f.name).alias(f.name) for f in schema])


def read_delimited(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Exported delimited text as a table of the given schema.

    A file with line breaks in its values can only be read from its start, so each
    file is one task; exports of size come in many files.
    """
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema])
    rows = spark.read.schema(text).csv(path, mode="FAILFAST", nullValue=NO_VALUE, emptyValue="",
                                      **TEXT_FORMAT)
    return rows.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema])


class ExportedSources(Sources):
    """The source tables of a folder of exports: ``<collection>.json`` and ``<table>.csv``."""

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SOURCE_SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            read, suffix = (read_documents, "json") if name in DOCUMENT_TABLES else (read_delimited, "csv")
            path = f"{self.source_dir.rstrip('/')}/{name}.{suffix}"
            self._cache[name] = read(self.spark, path, source_schema(name))
        return self._cache[name]
