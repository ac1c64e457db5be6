"""Date and time helpers. All expressions are independent of the session time zone."""

from __future__ import annotations

import calendar
from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    date_from_unix_date,
    expr,
    floor,
    lit,
    replace,
    substring,
    timestamp_add,
    translate,
    unix_micros,
    unix_seconds,
    when,
)

_SECONDS_PER_DAY = 86_400
_SECONDS_PER_HOUR = 3_600
_ISO_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_hour_number(timestamp: Column | str) -> Column:
    """Return the number of whole hours since the Unix epoch."""
    return floor(unix_seconds(timestamp) / _SECONDS_PER_HOUR)


def to_utc_wall_time(timestamp: Column | str) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` holding its UTC wall-clock time."""
    return timestamp_add(
        "MICROSECOND", unix_micros(timestamp), midnight_literal(date(1970, 1, 1))
    )


def format_iso(column: Column | str, dtype: str) -> Column:
    """Format a ``date``, ``timestamp_ntz`` or ``timestamp`` (rendered in UTC) as ISO 8601."""
    value = col(column) if isinstance(column, str) else column
    if dtype == "timestamp":
        return concat(
            format_iso(to_utc_wall_time(value), "timestamp_ntz"), lit("+00:00")
        )
    text = value.cast("string")
    return translate(text, " ", "T") if dtype == "timestamp_ntz" else text


def utc_minute_text(timestamp: Column | str) -> Column:
    """Format a timestamp in UTC, truncated to the minute, e.g. ``2025-02-14T06:30``."""
    return substring(format_iso(timestamp, "timestamp"), 1, 16)


def midnight_literal(day: date) -> Column:
    """Return the start of ``day`` as a ``timestamp_ntz`` literal for Parquet filter pushdown."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def parse_compact_date(column: str) -> Column:
    """Parse ``yyyyMMdd`` strings as dates, returning null for malformed or invalid dates.

    This runs on every row of the largest table, so it uses arithmetic instead of a date formatter.
    An eight-byte string that casts to at least ten million must be all digits and skips the regex.
    """
    date_int = f"try_cast(`{column}` as int)"
    year = f"int({date_int} div 10000)"
    month = f"int({date_int} div 100 % 100)"
    day = f"{date_int} % 100"
    return expr(f"""if(octet_length(`{column}`) = 8
               and ({date_int} >= 10000000 or `{column}` rlike '(?!0000)[0-9]{{8}}')
               and {month} >= 1 and {month} <= 12 and {day} >= 1
               and ({day} <= 28 or {day} <= day(last_day(make_date({year}, {month}, 1)))),
               make_date({year}, {month}, {day}), null)""")


def format_compact_date(day: Column) -> Column:
    """Format a date as ``yyyyMMdd``."""
    return replace(day.cast("string"), lit("-"))


def parse_gas_time(text: Column) -> Column:
    """Strictly parse ``yyyy-MM-dd`` or ``yyyy-MM-ddTHH:mm:ss`` as ``timestamp_ntz``, else null."""
    matches_format = text.rlike(rf"\A{_ISO_DATE_PATTERN}(T\d\d:\d\d:\d\d)?\z")
    return when(matches_format, text.try_cast("timestamp_ntz"))


def parse_local_minute(text: Column) -> Column:
    """Strictly parse ``yyyy-MM-ddTHH:mm`` as ``timestamp_ntz``, else null."""
    return when(
        text.rlike(rf"\A{_ISO_DATE_PATTERN}T\d\d:\d\d\z"),
        text.try_cast("timestamp_ntz"),
    )


def lead_days(step_hours: Column) -> Column:
    """Return the whole days from midnight of the weather run date to a step's valid time."""
    return floor(step_hours / 24).cast("int")


def calendar_features(day: Column | str) -> dict[str, Column]:
    """Return day of week (Monday is 0), weekend flag and month columns for ``withColumns``."""
    weekday = F.weekday(day)
    return {
        "day_of_week": weekday,
        "is_weekend": (weekday >= 5).cast("int"),
        "month": F.month(day),
    }


def utc_now() -> datetime:
    return datetime.now(timezone.utc)


def as_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    if timestamp.tzinfo is None:
        return timestamp.replace(tzinfo=timezone.utc)
    return timestamp.astimezone(timezone.utc)


def years_before(day: date, years: int) -> date:
    """Subtract ``years`` from a date, clamping 29 February to the 28th in non-leap years."""
    year = day.year - years
    return date(year, day.month, min(day.day, calendar.monthrange(year, day.month)[1]))
