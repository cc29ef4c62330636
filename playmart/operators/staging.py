"""Staging: raw feed rows to typed staging rows under the load rules.

Events: numbers going to text columns become decimal digits, text that is
empty or only whitespace becomes null, text over 256 UTF-8 bytes is cut to
whole characters, epoch milliseconds become zone-free timestamps and the user
id text becomes an int.  Songs: text is kept exactly as delivered (but may not
exceed 256 bytes), coordinates are rounded to whole degrees.

Any value that does not convert raises an error when the rows are computed,
so a write of the result fails as a whole and leaves its target unchanged.
All steps are narrow projections: no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import StringType

from playmart.functions.text import is_blank_or_empty, truncate_utf8
from playmart.functions.time import epoch_millis_to_timestamp
from playmart.schemas import (EVENT_TEXT_COLUMNS, SONG_TEXT_COLUMNS, STAGING_EVENTS,
                              STAGING_SONGS, TEXT_MAX_BYTES)

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


def checked_int(c: Column, what: str) -> Column:
    """Cast a whole number to int, failing on values outside the int range."""
    return F.when(c.isNull(), F.lit(None).cast("int")).when(
        c.between(INT_MIN, INT_MAX), c.cast("int")).otherwise(
        F.raise_error(F.concat(F.lit(f"{what} out of int range: "), c.cast("string"))).cast("int"))


def user_id_from_text(c: Column, blank_is_null: bool = True) -> Column:
    """User id text to int: '' (and, by default, whitespace-only text) gives
    null, decimal digits within int range give the int, anything else fails."""
    missing = is_blank_or_empty(c) if blank_is_null else (c == "")
    value = F.when(c.rlike(r"^[0-9]+\z"), c.try_cast("int"))
    return F.when(~missing, F.coalesce(value, F.raise_error(F.concat(F.lit("userId is not an int: "), c)).cast("int")))


def clean_event_text(c: Column, max_bytes: int = TEXT_MAX_BYTES) -> Column:
    """Empty or whitespace-only text to null, then cut to ``max_bytes``."""
    return F.when(~is_blank_or_empty(c), truncate_utf8(c, max_bytes))


def coerce_events(raw: DataFrame) -> DataFrame:
    """Raw event records in staging order and types, text kept exactly.

    Numbers going to text columns become decimal digits; ``userId`` ''
    gives null, digits the int; ``sessionId`` must fit an int; ``ts`` becomes
    1970-01-01 plus ts milliseconds.
    """
    cols = []
    for field in STAGING_EVENTS.fields:
        name = field.name
        if name == "userID":
            cols.append(user_id_from_text(F.col("userId"), blank_is_null=False).alias("userID"))
        elif name == "sessionId":
            cols.append(checked_int(F.col("sessionId"), "sessionId").alias(name))
        elif name == "ts":
            cols.append(epoch_millis_to_timestamp(F.col("ts")).alias(name))
        elif name == "length":
            cols.append(F.col(name).cast("double").alias(name))
        else:
            cols.append(F.col(name).cast("string").alias(name))
    return raw.select(*cols)


def stage_events(raw: DataFrame, max_bytes: int = TEXT_MAX_BYTES, keep: Sequence[str] = ()) -> DataFrame:
    """Raw event records to staging_events rows (one per record, repeats kept),
    with the columns ``keep`` of ``raw`` in front.

    Numbers written as digits are never blank or long, so the text rules leave
    them out.  All columns together have to stay a small expression: the JVM
    interprets a generated method of over 8,000 bytes instead of compiling it."""
    numbers = {f.name for f in raw.schema.fields if not isinstance(f.dataType, StringType)}
    cols = []
    for field in STAGING_EVENTS.fields:
        name = field.name
        if name in EVENT_TEXT_COLUMNS:
            cols.append((F.col(name).cast("string") if name in numbers else clean_event_text(F.col(name), max_bytes)).alias(name))
        elif name == "userID":
            cols.append(user_id_from_text(F.col("userId").cast("string")).alias("userID"))
        elif name == "sessionId":
            cols.append(checked_int(F.col("sessionId"), "sessionId").alias(name))
        elif name == "ts":
            cols.append(epoch_millis_to_timestamp(F.col("ts")).alias(name))
        else:
            cols.append(F.col(name).cast("double").alias(name))
    return raw.select(*keep, *cols)


def round_degrees(c: Column) -> Column:
    """Coordinates to whole degrees, halves away from zero, as decimal(18,0)."""
    return F.round(c.cast("double"), 0).cast("decimal(18,0)")


def checked_text(c: Column, name: str, max_bytes: int = TEXT_MAX_BYTES) -> Column:
    """Text unchanged, failing when its UTF-8 form exceeds ``max_bytes``."""
    return F.when(F.octet_length(c) > max_bytes, F.raise_error(
        F.lit(f"{name} longer than {max_bytes} bytes")).cast("string")).otherwise(c)


def stage_songs(raw: DataFrame, max_bytes: int = TEXT_MAX_BYTES) -> DataFrame:
    """Raw catalog records to staging_songs rows (one per record)."""
    cols = []
    for field in STAGING_SONGS.fields:
        name = field.name
        if name in SONG_TEXT_COLUMNS:
            cols.append(checked_text(F.col(name).cast("string"), name, max_bytes).alias(name))
        elif name in ("latitude", "longitude"):
            cols.append(round_degrees(F.col(name)).alias(name))
        elif name == "year":
            cols.append(checked_int(F.col(name), "year").alias(name))
        else:
            cols.append(F.col(name).cast("double").alias(name))
    return raw.select(*cols)
