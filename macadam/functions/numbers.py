"""Column expressions for numeric parsing, range checks and arithmetic."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    lit,
    nullif,
    nullifzero,
    replace,
    rint,
    sqrt,
    try_divide,
    when,
)
from pyspark.sql.types import DataType

from macadam.functions import ColumnOrName, as_column
from macadam.spec import Bounds

# These patterns are stricter than a cast, which accepts " -1" as an integer and "1d" as a double.
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = (
    r"\A *+[+-]?([0-9]++[.,]?[0-9]*+|[.,][0-9]++)([eE][+-]?[0-9]++)? *+\z"
)


def is_finite(value: ColumnOrName) -> Column:
    """Check that a value is neither NaN nor infinite. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def parse_integer(text: ColumnOrName, data_type: DataType | str = "int") -> Column:
    """Parse an optionally signed integer; null if it is malformed or overflows ``data_type``."""
    text = as_column(text)
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def parse_decimal_comma(text: ColumnOrName) -> Column:
    """Parse ``48,85`` or ``48.85`` as a double, ignoring surrounding spaces; null unless finite."""
    text = as_column(text)
    normalized = replace(text, lit(","), lit("."))
    parsed = when(text.rlike(_DECIMAL_PATTERN), normalized.try_cast("double"))
    return nullif(nullif(parsed, lit(math.inf)), lit(-math.inf))


def null_if_out_of_bounds(value: ColumnOrName, bounds: Bounds) -> Column:
    """Replace values outside the inclusive bounds with null."""
    value = as_column(value)
    return when(value.between(*bounds), value)


def indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def total(value: ColumnOrName) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def percent(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return ``part`` as an unrounded percentage of ``whole``, or null if ``whole`` is 0."""
    return try_divide(as_column(part) * 100.0, whole)


def rounded_percent(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return one count as a percentage of another, rounded half up to two decimal places.

    Returns null if ``whole`` is 0. Uses integer arithmetic because floating-point error would
    round ties such as 23 of 160 (14.375) down.
    """
    part, whole = (as_column(count).cast("decimal(20,0)") for count in (part, whole))
    basis_points = call_function("div", part * 20_000 + whole, nullifzero(whole) * 2)
    return basis_points / 100.0


def whole_cents(amount: ColumnOrName) -> Column:
    """Convert an amount to cents, rounding half up, so sums are exact regardless of row order."""
    return rint(F.round(amount, 2) * 100)


def wilson_interval(
    successes: ColumnOrName, trials: ColumnOrName, z: float
) -> tuple[Column, Column]:
    """Return the Wilson score interval bounds as percentages. Also suitable for rare events."""
    successes = as_column(successes).cast("double")
    trials = as_column(trials).cast("double")
    centre = successes + z**2 / 2
    margin = z * sqrt(try_divide(successes * (trials - successes), trials) + z**2 / 4)
    return percent(centre - margin, trials + z**2), percent(
        centre + margin, trials + z**2
    )
