"""Date and time expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_add,
    dayname,
    hour,
    last_day,
    lit,
    make_date,
    make_dt_interval,
    substring_index,
    trim,
    trunc,
    when,
)

from macadam.functions import ColumnOrName, as_column
from macadam.functions.numbers import parse_integer, null_if_out_of_bounds
from macadam.spec import Bounds

_YEAR_BOUNDS = Bounds(1000, 9999)
_MONTH_BOUNDS = Bounds(1, 12)
_HOUR_BOUNDS = Bounds(0, 23)


def date_from_parts(
    year: ColumnOrName, month: ColumnOrName, day: ColumnOrName
) -> Column:
    """Build a date, returning null unless the parts form a valid date with a four-digit year."""
    first_day = make_date(
        null_if_out_of_bounds(year, _YEAR_BOUNDS),
        null_if_out_of_bounds(month, _MONTH_BOUNDS),
        lit(1),
    )
    day = as_column(day)
    return when(
        day.between(1, F.day(last_day(first_day))),
        date_add(first_day, day.cast("int") - 1),
    )


def hour_of_day(clock_text: ColumnOrName) -> Column:
    """Parse the hour from a string like ``07:05``; null for ``1730``, ``24:00`` or ``18h20``."""
    return null_if_out_of_bounds(
        parse_integer(trim(substring_index(clock_text, ":", 1))), _HOUR_BOUNDS
    )


def weekday_label(moment: ColumnOrName) -> Column:
    """Return the abbreviated English weekday name, ``Mon`` to ``Sun``."""
    return dayname(as_column(moment).cast("date"))


def month_start(moment: ColumnOrName) -> Column:
    """Return the first day of the calendar month."""
    return trunc(as_column(moment).cast("date"), "month")


def hour_start(moment: ColumnOrName) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour.

    Avoids ``date_trunc``, which uses the session time zone and shifts times in a DST gap.
    """
    midnight = as_column(moment).cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(moment))


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional wall-clock minutes between two ``timestamp_ntz`` values."""
    seconds = (as_column(end) - as_column(start)).cast("decimal(20,6)")
    return seconds.cast("double") / 60


def month_index(moment: ColumnOrName) -> Column:
    """Return an index that increases by one with each calendar month."""
    return F.year(moment) * 12 + F.month(moment)
