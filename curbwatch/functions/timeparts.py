"""Observation date text to timestamps and the calendar labels of the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbwatch.functions.text import full_match

# yyyy-MM-dd'T'H:mm with optional :ss; the shape is checked before parsing so
# trailing text, fractions and day-first dates give null.  Year 0000 is not a
# date of the proleptic calendar range Spark and its clients support.
EVENT_TIME_SHAPE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{1,2}:[0-9]{2}(?::[0-9]{2})?"
EVENT_TIME_FORMAT = "yyyy-MM-dd'T'H:mm[:ss]"

# Labels of the reports.
WEEK_DAY = "Week day"
WEEKEND_DAY = "Week-end day"
DAY_TIME = "Day Time"
NIGHT_TIME = "NightTime"
DAY_TIME_FIRST_HOUR = 7
DAY_TIME_LAST_HOUR = 20
# Divisors of the per-day and per-hour averages: 5 week days or 2 weekend
# days; 14 day-time hours or 10 night-time hours.
DAYS_IN_WEEK_DAY_GROUP = 5
DAYS_IN_WEEKEND_GROUP = 2
HOURS_IN_DAY_TIME = 14
HOURS_IN_NIGHT_TIME = 10


def parse_event_time(date: Column, require_seconds: bool = False) -> Column:
    """Wall-clock timestamp of the date text, null when it is not a valid date-time.

    Senders drop ':ss' when the seconds are zero, so seconds are optional;
    `require_seconds=True` keeps the stricter pattern that loses those rows."""
    shape = EVENT_TIME_SHAPE.replace("(?::[0-9]{2})?", ":[0-9]{2}") if require_seconds else EVENT_TIME_SHAPE
    return F.when(full_match(date, shape), F.try_to_timestamp(date, F.lit(EVENT_TIME_FORMAT)))


DAY_FIRST_SHAPE = r"([0-9]{2})/([0-9]{2})/([0-9]{4})(T.*)"


def recover_event_time(date: Column) -> Column:
    """Like `parse_event_time`, but fractions of a second are dropped and dates may
    also be written day first (dd/MM/yyyy)."""
    whole = F.regexp_replace(date, r"(:[0-9]{2}:[0-9]{2})\.[0-9]+\z", "$1")
    year_first = F.when(full_match(whole, DAY_FIRST_SHAPE), F.regexp_replace(whole, DAY_FIRST_SHAPE, "$3-$2-$1$4"))
    return F.coalesce(parse_event_time(whole), parse_event_time(year_first))


def iso_weekday(ts: Column) -> Column:
    """Monday 1 to Sunday 7."""
    return (F.weekday(ts) + 1).cast("int")


def weekday_name(ts: Column) -> Column:
    return F.date_format(ts, "E")


def hour_label(ts: Column) -> Column:
    return F.date_format(ts, "HH")


def day_type_of_weekday(iso: Column) -> Column:
    """'Week day' below 6, 'Week-end day' from 6; null stays null."""
    return F.when(iso < 6, F.lit(WEEK_DAY)).when(iso >= 6, F.lit(WEEKEND_DAY))


def day_part_of_hour(hour: Column) -> Column:
    """'Day Time' for hours 7 to 20, 'NightTime' otherwise; null stays null."""
    return (F.when(hour.between(DAY_TIME_FIRST_HOUR, DAY_TIME_LAST_HOUR), F.lit(DAY_TIME))
            .when(hour.isNotNull(), F.lit(NIGHT_TIME)))


def day_type(ts: Column) -> Column:
    return day_type_of_weekday(iso_weekday(ts))


def day_part(ts: Column) -> Column:
    return day_part_of_hour(F.hour(ts))


def per_day_rate(label: Column, n: Column) -> Column:
    """Count per day of a day type: truncating division by 5 for week days
    and by 2 for every other group, the null group included."""
    return _int_div(n, F.when(label == WEEK_DAY, F.lit(DAYS_IN_WEEK_DAY_GROUP))
                    .otherwise(F.lit(DAYS_IN_WEEKEND_GROUP)))


def per_hour_rate(label: Column, n: Column) -> Column:
    """Count per hour of a day part: truncating division by 14 for day time
    and by 10 for every other group, the null group included."""
    return _int_div(n, F.when(label == DAY_TIME, F.lit(HOURS_IN_DAY_TIME))
                    .otherwise(F.lit(HOURS_IN_NIGHT_TIME)))


def _int_div(n: Column, d: Column) -> Column:
    """Truncating division of a non-negative count."""
    return F.floor(n.cast("long") / d).cast("long")
