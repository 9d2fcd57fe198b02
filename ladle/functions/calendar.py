"""Calendar and duration expressions over zone-less timestamps.

All of them are independent of the session time zone: they use interval
arithmetic and field extraction on TIMESTAMP_NTZ, never a zoned conversion.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, functions as F

def ts_literal(value: dt.datetime | str) -> Column:
    """A TIMESTAMP_NTZ literal."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(value).cast("timestamp_ntz")


def date_literal(value: dt.date | str) -> Column:
    if isinstance(value, dt.date):
        value = value.isoformat()
    return F.lit(value).cast("date")


def midnight(day: Column) -> Column:
    """Midnight at the start of a date, as TIMESTAMP_NTZ."""
    return day.cast("timestamp_ntz")


def whole_seconds_text(ts: Column) -> Column:
    """A zone-less timestamp as 'yyyy-MM-dd HH:mm:ss' text, fractions dropped.

    A cast, unlike a date format, does not pass through the session's zone.
    """
    return F.substring(ts.cast("string"), 1, 19)


def parse_second_text(text: Column) -> Column:
    """Read 'yyyy-MM-dd HH:mm:ss' text as TIMESTAMP_NTZ; null when unreadable."""
    shaped = text.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
    return F.when(shaped, text.try_cast("timestamp_ntz"))


def calendar_parts(ts: Column) -> dict[str, Column]:
    """Year, month, day, time-of-day text and calendar date of a timestamp."""
    return {
        "year": F.year(ts).cast("int"),
        "month": F.month(ts).cast("int"),
        "day": F.dayofmonth(ts).cast("int"),
        "time": F.substring(ts.cast("string"), 12, 8),
        "date": F.to_date(ts),
    }


def micros_between(start: Column, end: Column) -> Column:
    """(end - start) in whole microseconds, exact, from the interval's fields."""
    iv = end - start
    return (F.extract(F.lit("DAY"), iv).cast("long") * 86_400_000_000
            + F.extract(F.lit("HOUR"), iv).cast("long") * 3_600_000_000
            + F.extract(F.lit("MINUTE"), iv).cast("long") * 60_000_000
            + (F.extract(F.lit("SECOND"), iv) * 1_000_000).cast("long"))


def minutes_between(start: Column, end: Column) -> Column:
    """(end - start) in minutes as a double, fractions kept, sign kept."""
    return micros_between(start, end).cast("double") / 60_000_000.0


def days_between(start: Column, end: Column) -> Column:
    """Whole days from one date to another."""
    return F.datediff(end, start).cast("int")
