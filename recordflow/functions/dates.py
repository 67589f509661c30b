"""Parsing of partial or invalid dates, and UTC conversions that ignore the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

_YEAR_PATTERN = r"(?!0000)\d{4}"


def date_from_parts(parts: Column) -> Column:
    """Parse a struct of year, month and day strings; a missing month or day defaults to 1.

    Null fields are skipped, so a day without a month is parsed as the month. Month names and
    invalid dates return null.
    """
    text = F.trim(F.concat_ws("-", parts["year"], parts["month"], parts["day"]))
    return _parse_date_if_matches(text, _YEAR_PATTERN + r"(-\d{1,2}){0,2}")


def year_or_day(text: Column) -> Column:
    """Parse `yyyy` (as 1 January) or `yyyy-MM-dd` to a date; any other format returns null."""
    return _parse_date_if_matches(text, _YEAR_PATTERN + r"(-\d{2}-\d{2})?")


def iso_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, defaulting the time to midnight and the time zone to UTC."""
    with_time = F.when(text.contains("T"), text).otherwise(
        F.concat(text, F.lit("T00:00:00"))
    )
    with_zone = F.when(text.rlike(r"T.*[Z+-]"), text).otherwise(
        F.concat(with_time, F.lit("Z"))
    )
    return with_zone.try_cast("timestamp")


def epoch_period_index(instant: Column, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing `instant`, counted from the epoch."""
    return F.floor(F.unix_seconds(instant) / period_seconds)


def utc_day(instant: Column) -> Column:
    return F.date_from_unix_date(
        epoch_period_index(instant, SECONDS_PER_DAY).cast("int")
    )


def utc_year(instant: Column) -> Column:
    return F.year(utc_day(instant))


def utc_midnight(day: Column) -> Column:
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * SECONDS_PER_DAY)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the fractional number of seconds from `start` to `end`."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def _parse_date_if_matches(text: Column, pattern: str) -> Column:
    return F.when(text.rlike(rf"\A{pattern}\z"), text).try_cast("date")
