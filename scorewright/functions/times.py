"""Event-time parsing and UTC calendar parts.

Event times arrive as ISO 8601 text: a date, ``T`` or a space, ``hh:mm:ss``,
an optional fraction and an optional ``Z`` or ``+hh:mm``/``-hh:mm`` offset.
Text without a zone means UTC. Anything else, including impossible dates such
as 31 February, is unparseable.

Calendar parts are computed from the instant in integer arithmetic, so they are
UTC whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_8601 = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"
_HAS_ZONE = r"(Z|[+-]\d{2}:\d{2})\z"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Full English weekday names, Monday first (weekday() numbers them 0-6).
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def parse_event_time(text: Column) -> Column:
    """ISO 8601 text to a timestamp instant; null when missing or unparseable."""
    # Most texts end in Z, which is much cheaper to see than to match.
    zoned = F.when(text.endswith("Z") | text.rlike(_HAS_ZONE), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_8601), zoned.try_cast("timestamp"))


def time_status(text: Column, parsed: Column) -> Column:
    """'ok', 'null' (no text) or 'unparseable' for an event-time text."""
    return (
        F.when(text.isNull(), F.lit("null"))
        .when(parsed.isNull(), F.lit("unparseable"))
        .otherwise(F.lit("ok"))
    )


def floor_div(x: Column, d: int) -> Column:
    """Integer division rounding toward negative infinity."""
    return ((x - F.pmod(x, F.lit(d))) / F.lit(d)).cast("long")


def utc_date(ts: Column) -> Column:
    return F.date_from_unix_date(floor_div(F.unix_micros(ts), MICROS_PER_DAY).cast("int"))


def utc_hour(ts: Column) -> Column:
    return F.pmod(floor_div(F.unix_micros(ts), MICROS_PER_HOUR), F.lit(24)).cast("int")


def utc_day(ts: Column) -> Column:
    return F.dayofmonth(utc_date(ts))


def utc_month(ts: Column) -> Column:
    return F.month(utc_date(ts))


def utc_year(ts: Column) -> Column:
    return F.year(utc_date(ts))


def weekday_number(date: Column) -> Column:
    """1 = Monday through 7 = Sunday."""
    return (F.weekday(date) + 1).cast("int")


def weekday_name(date: Column) -> Column:
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return F.element_at(names, weekday_number(date))


def whole_days_between(later_micros: Column, earlier_micros: Column) -> Column:
    """Whole elapsed 24-hour periods, floored (negative when ``later`` is earlier)."""
    return floor_div(later_micros - earlier_micros, MICROS_PER_DAY)


def whole_seconds_between(later_micros: Column, earlier_micros: Column) -> Column:
    return floor_div(later_micros - earlier_micros, MICROS_PER_SECOND)
