"""Text cleaning rules of the event load."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from playmart.schemas import TEXT_MAX_BYTES

# Space, tab, CR, LF, VT and FF.
_WHITESPACE = " \t\r\n\x0B\f"


def is_blank_or_empty(c: Column) -> Column:
    """True when the text holds nothing but whitespace characters."""
    return F.ltrim(c, F.lit(_WHITESPACE)) == ""


def is_blank(c: Column) -> Column:
    """True when the text consists only of whitespace characters."""
    return (c != "") & is_blank_or_empty(c)


def blanks_as_null(c: Column) -> Column:
    """Null for whitespace-only text; every other value is kept untrimmed."""
    return F.when(~is_blank(c), c)


def empty_as_null(c: Column) -> Column:
    """Null for the empty string; whitespace-only text is kept."""
    return F.nullif(c, F.lit(""))


def utf8_length(c: Column) -> Column:
    """Length of the text's UTF-8 encoding in bytes."""
    return F.octet_length(c)


def truncate_utf8(c: Column, max_bytes: int = TEXT_MAX_BYTES) -> Column:
    """Longest prefix of whole characters whose UTF-8 form fits ``max_bytes``.

    The last character that begins within ``max_bytes`` + 1 bytes is the first
    one that does not fit.
    """
    begun = F.char_length(F.substring(c.cast("binary"), 1, max_bytes + 1).cast("string"))
    return F.when(F.octet_length(c) <= max_bytes, c).otherwise(F.left(c, begun - 1))
