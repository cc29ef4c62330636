"""Words and lines as column expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

#: White space between words: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\x0c\r"


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def word_list(text: Column) -> Column:
    """The words in order; empty for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def line_hash(line: Column) -> Column:
    """Hash of a line without regard to case and outer white space."""
    return F.xxhash64(F.lower(F.btrim(line, F.lit(SPACES))))


def page_of(lines: Column) -> Column:
    """Identifies a page by all its distinct line hashes, so that only copies agree on it."""
    return F.xxhash64(F.array_sort(F.array_distinct(lines)))
