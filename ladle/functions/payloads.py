"""Typed reading of the bonus system's JSON event payloads.

Payloads are parsed once into a VARIANT (``try_parse_json``), which keeps
JSON numbers exact and reports each value's JSON kind, so validation and
extraction stay inside the JVM with no Python UDF.  A truncated or otherwise
invalid payload parses to NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ladle.functions.calendar import parse_second_text
from ladle.schemas import MONEY

_INTEGER = "BIGINT"


def parse(text: Column) -> Column:
    return F.try_parse_json(text)


def with_parsed(df: DataFrame, text: str, out: str = "__v") -> DataFrame:
    """Add column ``out``: the payload in column ``text`` parsed once per row.

    The parse is produced by exploding a one-element array.  The optimizer
    cannot move a filter on a generated column below the generator, so a
    later filter on a field read from the payload stays above the parse
    instead of being inlined beneath it, which would parse every payload a
    second time (and, below a repartition, in the scan's tasks).
    """
    return df.select("*", F.explode(F.array(parse(F.col(text)))).alias(out))


def kind(v: Column, path: str | None = None) -> Column:
    """The JSON kind of a value ('OBJECT<...>', 'ARRAY<...>', 'BIGINT', ...)."""
    node = v if path is None else F.try_variant_get(v, path, "variant")
    return F.schema_of_variant(node)


def is_object(v: Column) -> Column:
    return F.coalesce(kind(v).startswith("OBJECT"), F.lit(False))


def is_integer(v: Column, path: str) -> Column:
    return F.coalesce(kind(v, path) == F.lit(_INTEGER), F.lit(False))


def is_string(v: Column, path: str) -> Column:
    return F.coalesce(kind(v, path) == F.lit("STRING"), F.lit(False))


def is_array(v: Column, path: str) -> Column:
    return F.coalesce(kind(v, path).startswith("ARRAY"), F.lit(False))


def is_number(v: Column, path: str) -> Column:
    # One kind lookup, one pattern: the lookup is the costly part.
    return F.coalesce(kind(v, path).rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)"), F.lit(False))


def integer(v: Column, path: str, type_: str = "bigint") -> Column:
    """An integer field, null when absent or not a JSON integer."""
    return F.when(is_integer(v, path), F.try_variant_get(v, path, type_))


def string(v: Column, path: str) -> Column:
    return F.when(is_string(v, path), F.try_variant_get(v, path, "string"))


def money(v: Column, path: str) -> Column:
    """A numeric field read exactly as DECIMAL(14,2); null when not a number."""
    return F.when(is_number(v, path), F.try_variant_get(v, path, MONEY.simpleString()))


def array(v: Column, path: str) -> Column:
    """An array field as ARRAY<VARIANT>; NULL when absent or not an array.

    The typed extraction itself fails (to NULL) on anything but an array, so
    no schema of the array's contents is ever rendered."""
    return F.try_variant_get(v, path, "array<variant>")


def type_bonus_transactions(df: DataFrame, v: str = "__v") -> DataFrame:
    """Add typed fields and the status of a parsed bonus-transaction payload.

    ``v`` names the column holding the payload parsed by :func:`parse`.
    status: 'ok' when it is a JSON object with an integer user_id, a string
    order_id and an array product_payments; 'bad_json' when it is not a
    JSON object; 'missing_field' otherwise.  Fields are extracted once, in
    one projection, and the status is derived from them in the next.
    """
    p = F.col(v)
    fields = df.select(
        "*", integer(p, "$.user_id").alias("user_id"), string(p, "$.order_id").alias("order_id"),
        parse_second_text(string(p, "$.order_date")).alias("order_date"),
        array(p, "$.product_payments").alias("payments"))
    complete = (F.col("user_id").isNotNull() & F.col("order_id").isNotNull()
                & F.col("payments").isNotNull())
    # The root's kind is only looked at for rows already missing a field:
    # rendering the schema of a whole payload is the costly part.
    status = (F.when(p.isNull(), F.lit("bad_json"))
              .when(complete, F.lit("ok"))
              .when(is_object(p), F.lit("missing_field"))
              .otherwise(F.lit("bad_json")))
    return fields.withColumn("status", status).withColumn("n_lines", F.size("payments"))


def payment_line_fields(line: Column) -> dict[str, Column]:
    """Typed fields of one product_payments element (a VARIANT)."""
    return {
        "product_id": string(line, "$.product_id"),
        "product_name": string(line, "$.product_name"),
        "quantity": integer(line, "$.quantity", "int"),
        "price": money(line, "$.price"),
        "product_cost": money(line, "$.product_cost"),
        "bonus_payment": money(line, "$.bonus_payment"),
        "bonus_grant": money(line, "$.bonus_grant"),
    }
