"""Date and time column expressions.

All of them stay inside Spark's generated code; none needs Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

READING_FORMAT = "yyyy-MM-dd HH:mm:ss"
DAY_FORMAT = "yyyy-MM-dd"


def parse_timestamp(c: Column, fmt: str = READING_FORMAT) -> Column:
    """Text to a timestamp without zone; text that does not match is an error."""
    return F.to_timestamp_ntz(c, F.lit(fmt))


def parse_day_or_timestamp(c: Column) -> Column:
    """Accept both ``yyyy-MM-dd`` and ``yyyy-MM-dd HH:mm:ss`` text."""
    return F.to_timestamp_ntz(c, F.lit("yyyy-MM-dd[ HH:mm:ss]"))


def truncate_to_day(c: Column) -> Column:
    """Drop the time of day, keeping the calendar day with no zone shift."""
    return F.to_date(c)


def format_date(c: Column, fmt: str = "yyyyMMdd") -> Column:
    return F.date_format(c, fmt)


def is_calendar_day(text: Column) -> Column:
    """True when ``text`` is exactly ``yyyy-MM-dd`` and names a real calendar day."""
    shaped = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    return F.coalesce(shaped & F.try_to_date(text, DAY_FORMAT).isNotNull(), F.lit(False))


def to_day(text: Column) -> Column:
    """``yyyy-MM-dd`` text to a date, null when it is not a real day."""
    return F.when(is_calendar_day(text), F.try_to_date(text, DAY_FORMAT))


def week_start(day: Column) -> Column:
    """The Monday on or before ``day``."""
    return F.date_trunc("week", day).cast("date")


def day_of_text(text: Column) -> Column:
    """``yyyy-MM-dd`` text to a date; malformed text gives null instead of failing the job."""
    return text.try_cast("date")
