"""Strict date and time parsing, and calendar part extraction."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    dayofmonth,
    dayofyear,
    lit,
    month,
    quarter,
    substring_index,
    try_element_at,
    weekday,
    when,
    year,
)

CALENDAR_PARTS = ("year", "month", "day", "weekday", "quarter", "day_of_year")

_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DATE_OR_MONTH_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}(-[0-9]{2})?\z"
_TIME_PATTERN = r"\A([01]?[0-9]|2[0-3]):[0-5][0-9]\z"


def parse_day(text: Column) -> Column:
    """Parse a valid date in strict ``yyyy-MM-dd`` format, returning null for anything else."""
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def parse_day_or_month(text: Column) -> Column:
    """Parse a date like :func:`parse_day`, also accepting ``yyyy-MM`` as the first day of the month."""
    return when(text.rlike(_DATE_OR_MONTH_PATTERN), text.try_cast("date"))


def extract_calendar_parts(date: Column) -> dict[str, Column]:
    """Return the :data:`CALENDAR_PARTS` of a date, keyed by name. Monday is weekday 0."""
    extractors = (year, month, dayofmonth, weekday, quarter, dayofyear)
    return {name: extract(date) for name, extract in zip(CALENDAR_PARTS, extractors)}


def clock_hours(text: Column) -> Column:
    """Parse ``H:mm`` or ``HH:mm`` as fractional hours (``17:30`` is 17.5), returning null for invalid times."""
    hour, minute = (
        substring_index(text, ":", index).try_cast("int") for index in (1, -1)
    )
    return when(text.rlike(_TIME_PATTERN), hour + minute / 60)


def years_since_status(years: Column, date: Column) -> Column:
    """Return the year of ``date`` minus the last of the ascending ``years``; may be negative as they are a snapshot."""
    return year(date) - try_element_at(years, lit(-1))
