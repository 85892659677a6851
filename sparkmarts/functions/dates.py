"""Column expressions for dates and ``TIMESTAMP_NTZ`` values, which are assumed to be in UTC."""

from datetime import datetime
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    expr,
    month,
    timestamp_add,
    trim,
    try_to_date,
    when,
    year,
)

from sparkmarts.functions.columns import ColumnOrName, as_column
from sparkmarts.functions.text import cast_matching

Precision = Literal["seconds", "milliseconds"]

_MONTH_PATTERN = "(?i:January|February|March|April|May|June|July|August|September|October|November|December)"
_YEAR_PATTERN = "(?!0000)[0-9]{4}"
_UNIT_SECONDS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}
_CURRENT_TIMESTAMP_SQL = {
    "seconds": "timestampadd(SECOND, unix_seconds(current_timestamp()), TIMESTAMP_NTZ '1970-01-01')",
    "milliseconds": "timestampadd(MILLISECOND, unix_millis(current_timestamp()), TIMESTAMP_NTZ '1970-01-01')",
}


def parse_long_date(text: ColumnOrName) -> Column:
    """Parse a date like 'March 7, 2019', ignoring case and surrounding spaces. Return null if invalid."""
    trimmed = trim(text)
    well_formed = trimmed.rlike(rf"\A{_MONTH_PATTERN} [0-9]{{1,2}}, {_YEAR_PATTERN}\z")
    return when(well_formed, try_to_date(trimmed, "MMMM d, yyyy"))


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse an ISO date like '2019-03-07'. Return null if invalid."""
    return cast_matching(text, _YEAR_PATTERN + "-[0-9]{2}-[0-9]{2}", "date")


def month_key(moment: ColumnOrName) -> Column:
    """Return the month as a YYYYMM integer, such as 202511."""
    return year(moment) * 100 + month(moment)


def truncate_time(
    moment: ColumnOrName, unit: Literal["second", "minute", "hour", "day"]
) -> Column:
    """Truncate a timestamp to the given unit.

    Avoids ``date_trunc``, which converts through the session time zone and shifts times in a daylight-saving gap.
    """
    moment = as_column(moment)
    midnight = moment.cast("date").cast("timestamp_ntz")
    elapsed_seconds = (moment - midnight).cast("long")
    return timestamp_add(
        "SECOND", elapsed_seconds - elapsed_seconds % _UNIT_SECONDS[unit], midnight
    )


def add_days(start_date: ColumnOrName, days: ColumnOrName) -> Column:
    """Add a whole number of days to a date. ``days`` can have any numeric type."""
    return date_add(start_date, as_column(days).cast("int"))


def add_seconds(moment: ColumnOrName, seconds: ColumnOrName) -> Column:
    """Add a whole number of seconds to a timestamp."""
    return timestamp_add("SECOND", seconds, moment)


def calendar_year_diff(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the difference in calendar years. For example, 2000-12-31 to 2020-01-01 is 20."""
    return year(end) - year(start)


def load_time_sql(
    as_of: datetime | None = None, precision: Precision = "seconds"
) -> str:
    """Return SQL for the load timestamp, usable as a column default: ``as_of`` in UTC, or the current time if None."""
    if as_of is None:
        return _CURRENT_TIMESTAMP_SQL[precision]
    if as_of.tzinfo:
        as_of = (as_of - as_of.utcoffset()).replace(tzinfo=None)
    return f"TIMESTAMP_NTZ '{as_of.isoformat(' ', precision)}'"


def load_time(
    as_of: datetime | None = None, precision: Precision = "seconds"
) -> Column:
    """Return the load timestamp as a column: ``as_of``, or the query start time if None."""
    return expr(load_time_sql(as_of, precision))
