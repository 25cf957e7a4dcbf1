"""Ticket export fields: quote-aware splitting, dates, times and checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbwatch.functions.text import full_match

# One comma-separated field: a quoted field (with "" for a quote) that ends at
# a comma or the end of the line, or else any run of non-comma characters.
# The quoted form is written as an unrolled loop with possessive quantifiers,
# so the regex engine iterates over runs of text instead of recursing per
# character (long quoted descriptions would overflow its stack).
# Every field is matched with the comma before it (the line gets a leading
# comma), so no match is empty and an empty first field is not skipped.
QUOTED_FIELD = r'"[^"]*+(?:""[^"]*+)*+"'
CSV_FIELD = r',(' + QUOTED_FIELD + r'(?=,|\z)|[^,]*+)'

# Zero-based positions of the fields used downstream.
SUMMONS, PLATE, STATE, ISSUE_DATE, CODE, PRECINCT, TIME = 0, 1, 2, 4, 5, 14, 19

# Point given to tickets whose precinct is not in the precinct table.
FALLBACK_LATITUDE = 40.7205994
FALLBACK_LONGITUDE = -74.0083416


def unquote(field: Column) -> Column:
    """Remove the enclosing quotes of a quoted field and undouble its quotes."""
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(full_match(field, QUOTED_FIELD), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def split_csv_line(line: Column) -> Column:
    """All fields of a comma-separated line; empty fields are '' (never null)."""
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_FIELD), 1), unquote)


def field(fields: Column, i: int) -> Column:
    """Field i (zero-based), null beyond the end of the line."""
    return F.get(fields, i)


def is_short_line(fields: Column) -> Column:
    """Field 19 is missing, or it and every later field are empty."""
    n = F.size(fields)
    rest = F.concat_ws("", F.slice(fields, TIME + 1, F.greatest(n - TIME, F.lit(1))))
    return (n <= TIME) | (rest == "")


def precinct_number(text: Column) -> Column:
    """ASCII digits only (leading zeros allowed) fitting INT, else null."""
    return F.when(full_match(text, "[0-9]+"), text.try_cast("int"))


def _days_in_month(y: Column, m: Column) -> Column:
    leap = ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)
    return (F.when(m == 2, F.when(leap, 29).otherwise(28))
            .when(m.isin(4, 6, 9, 11), 30).otherwise(31))


def iso_date_of_us_date(text: Column) -> Column:
    """'MM/dd/yyyy' naming a real proleptic-Gregorian date -> 'yyyy-MM-dd', else null.
    Any four-digit year is accepted, typo years included."""
    shape = full_match(text, "[0-9]{2}/[0-9]{2}/[0-9]{4}")
    m = F.substring(text, 1, 2).try_cast("int")
    d = F.substring(text, 4, 2).try_cast("int")
    y = F.substring(text, 7, 4).try_cast("int")
    valid = shape & m.between(1, 12) & (d >= 1) & (d <= _days_in_month(y, m))
    return F.when(valid, F.concat(F.substring(text, 7, 4), F.lit("-"), F.substring(text, 1, 2),
                                  F.lit("-"), F.substring(text, 4, 2)))


def time_is_valid(text: Column) -> Column:
    """Exactly five characters, the first four ASCII digits."""
    return F.coalesce((F.length(text) == 5) & full_match(F.substring(text, 1, 4), "[0-9]{4}"),
                      F.lit(False))


def time_24h(text: Column) -> Column:
    """Twelve-hour 'hhmmS' to 'HH:mm:00'.

    Hour 12 is 12 with suffix 'P' and 0 otherwise; suffix 'A' keeps the hour;
    any other suffix adds 12 modulo 24.  Invalid shapes give '00:00:00'; out
    of range hours and minutes pass through."""
    h = F.substring(text, 1, 2).cast("int")
    mm = F.substring(text, 3, 2)
    s = F.substring(text, 5, 1)
    hour = (F.when(h == 12, F.when(s == "P", F.lit(12)).otherwise(F.lit(0)))
            .when(s == "A", h)
            .otherwise((h + 12) % 24))
    return F.when(time_is_valid(text),
                  F.concat(F.lpad(hour.cast("string"), 2, "0"), F.lit(":"), mm, F.lit(":00"))) \
        .otherwise(F.lit("00:00:00"))
