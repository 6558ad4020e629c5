"""Date expressions that are independent of the session's locale and time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# English names, Monday first.
DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def date_key(date_col: Column | str) -> Column:
    """Return the date as an integer key in yyyyMMdd format."""
    return (F.year(date_col) * 10_000 + F.month(date_col) * 100 + F.day(date_col)).cast(
        "bigint"
    )


def weekday_attributes(date_col: Column | str) -> dict[str, Column]:
    """Return the day of week (Monday = 0), full English day name and weekend flag."""
    weekday = F.weekday(date_col)
    return {
        "day_of_week": weekday,
        "day_name": F.get(F.lit(list(DAY_NAMES)), weekday),
        "is_weekend": weekday >= DAY_NAMES.index("Saturday"),
    }


def calendar_attributes(date_col: Column | str) -> dict[str, Column]:
    """Return the ISO week, month, quarter and calendar year (2021-01-01 is week 53, year 2021)."""
    return {
        "week_of_year": F.weekofyear(date_col),
        "month": F.month(date_col),
        "month_name": F.monthname(date_col),
        "quarter": F.quarter(date_col),
        "year": F.year(date_col),
    }


def month_index(date_col: Column | str) -> Column:
    """Return months since year 0, a cheap grouping key where consecutive months differ by one."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def month_label(index: Column | str) -> Column:
    """Format a ``month_index`` as yyyy-MM."""
    first_day = F.add_months(F.lit("0000-01-01").cast("date"), index)
    return F.substring_index(first_day.cast("string"), "-", 2)


def week_start(date_col: Column | str) -> Column:
    """Return the Monday on or before ``date_col``."""
    return F.date_sub(date_col, F.weekday(date_col))


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, as stored in audit columns."""
    return datetime.now(UTC).replace(tzinfo=None)


def audit_time(load_time: datetime) -> Column:
    """Return a load time literal. Unlike ``current_timestamp``, it is fixed for the whole run."""
    return F.lit(load_time.isoformat()).cast("timestamp_ntz")
