"""Canonical JSON text for documents.

A document (a struct column) is rebuilt with its keys sorted at every depth,
timestamps as whole-second text and nulls kept, then written with
``to_json``.  Non-ASCII text is written as itself.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F
from pyspark.sql import types as T

from ladle.functions.calendar import whole_seconds_text


def _canonical(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StructType):
        fields = sorted(dtype.fields, key=lambda f: f.name)
        rebuilt = F.struct(*[_canonical(c.getField(f.name), f.dataType).alias(f.name) for f in fields])
        return F.when(c.isNotNull(), rebuilt)
    if isinstance(dtype, T.ArrayType):
        return F.transform(c, lambda e: _canonical(e, dtype.elementType))
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return whole_seconds_text(c)
    return c


def canonical_struct(df_schema: T.StructType, columns: list[str]) -> Column:
    """A struct of the given top-level columns with keys sorted at every depth."""
    fields = {f.name: f for f in df_schema.fields}
    ordered = sorted(columns)
    return F.struct(*[_canonical(F.col(f"`{n}`"), fields[n].dataType).alias(n) for n in ordered])


def canonical_json(df_schema: T.StructType, columns: list[str]) -> Column:
    """The given columns of a row as canonical JSON object text."""
    return F.to_json(canonical_struct(df_schema, columns), {"ignoreNullFields": "false"})
