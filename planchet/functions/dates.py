"""Column expressions for partial dates, periods and year ranges."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import col, floor, lit, nullif, regexp_extract, regexp_substr

PERIOD_YEARS = 50


def partial_year(text: Column | str) -> Column:
    """Extract the year from a free-form date: the first one to four digits, with any leading minus sign, or null."""
    return regexp_substr(text, lit("-?[0-9]{1,4}")).cast("smallint")


def full_date(text: Column | str) -> Column:
    """Parse a leading ``YYYY-MM-DD`` date. Return null if it is missing, invalid or in year 0."""
    date_text = regexp_extract(
        text, r"(?U)\A\s*((?!0000)[0-9]{4}-(?!00)[0-9]{2}-(?!00)[0-9]{2})", 1
    )
    return nullif(date_text, lit("")).try_cast("date")


def period_start(year: Column, years: int = PERIOD_YEARS) -> Column:
    """Round the year down to a multiple of ``years``. By default, -1 falls in the period starting at -50."""
    return (floor(year / years) * years).cast("int")


def year_span() -> Column:
    """Return ``max_year - min_year``, casting to int first because the difference can overflow a smallint."""
    return col("max_year").cast("int") - col("min_year")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the fractional seconds between two ``timestamp_ntz`` values, independent of the session time zone."""
    return (end - start).cast("decimal(20,6)").cast("double")


def utc_now() -> datetime:
    """Return the timestamp for inserted rows: the current UTC time as a naive datetime, truncated to seconds."""
    return datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)
