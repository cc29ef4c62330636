"""Time rules: epoch milliseconds to zone-free timestamps and calendar parts.

Every expression here works on TIMESTAMP_NTZ values, so no result depends on
the session time zone (a daylight-saving gap never shifts an hour).
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

def epoch_millis_to_timestamp(c: Column) -> Column:
    """1970-01-01 00:00:00.000 plus ``c`` milliseconds, without a time zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MILLISECOND", c.cast("long"), epoch)


def time_of_day(ts: Column) -> Column:
    """'HH:mm:ss.SSS' of a zone-free timestamp; null for null."""
    text = F.substring_index(ts.cast("string"), " ", -1)
    return F.rpad(F.when(F.length(text) == 8, F.concat(text, F.lit("."))).otherwise(text), 12, "0")


def date_parts(ts: Column) -> dict[str, Column]:
    """Hour, day of month, ISO week, month, calendar year and weekday
    (0 = Sunday to 6 = Saturday) of a zone-free timestamp."""
    return {
        "hour": F.hour(ts).cast("int"),
        "day": F.dayofmonth(ts).cast("int"),
        "week": F.weekofyear(ts).cast("int"),
        "month": F.month(ts).cast("int"),
        "year": F.year(ts).cast("int"),
        "weekday": (F.dayofweek(ts) - 1).cast("int"),
    }


def week_start(d: Column) -> Column:
    """The Monday on or before a date (or the date of a timestamp)."""
    day = d.cast("date")
    return F.date_sub(day, (F.dayofweek(day) + 5) % 7)


def epoch_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a zone-free timestamp (no
    session time zone involved, unlike a cast to TIMESTAMP)."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, ts)


def micros_to_timestamp(us: Column) -> Column:
    """The zone-free timestamp ``us`` microseconds after 1970-01-01."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", us, epoch)
