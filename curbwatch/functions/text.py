"""Strict text-to-value conversions shared by every parser."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def full_match(c: Column, pattern: str) -> Column:
    """True when the whole text matches `pattern` (a final newline does not slip through)."""
    return c.rlike(f"^(?:{pattern})\\z")


def parse_int(c: Column) -> Column:
    """Optionally signed decimal integer that fits INT, else null."""
    return F.when(full_match(c, INTEGER_PATTERN), c.try_cast("int"))


def parse_decimal(c: Column) -> Column:
    """Decimal number text as the nearest double, else null."""
    return F.when(full_match(c, DECIMAL_PATTERN), c.try_cast("double"))


def trim_spaces(c: Column) -> Column:
    return F.trim(c)


def trim_white(c: Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(c, r"^\s+|\s+\z", "")


def empty_to_null(c: Column) -> Column:
    return F.nullif(c, F.lit(""))


def strip_one_cr(c: Column) -> Column:
    """Remove one trailing carriage return."""
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def double_text(c: Column) -> Column:
    """Decimal text of a double that reads back as the same double."""
    return c.cast("string")
