"""Cleaning steps that transform a raw table into a silver table."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from macadam.functions.numbers import (
    indicator,
    parse_decimal_comma,
    null_if_out_of_bounds,
)
from macadam.functions.text import empty_to_null
from macadam.spec import TableSpec

Rules = Mapping[str, Column]
"""Conditions that a valid row must satisfy, keyed by the name of the violation each detects."""


def require_key(rows: DataFrame, *key_cols: str) -> DataFrame:
    """Drop rows with null in any key column."""
    return rows.filter(reduce(and_, (col(name).isNotNull() for name in key_cols)))


def add_pushdown_barrier(rows: DataFrame, *columns: str) -> DataFrame:
    """Prevent downstream filters from recomputing expensive derived ``columns``.

    Predicate pushdown inlines a column's full expression at every reference in the filter.
    Passing the columns through a single-row generator blocks this without changing the data.
    """
    barrier = inline(array(struct(*(col(name).alias(f"_{name}") for name in columns))))
    output_cols = (
        col(f"_{name}").alias(name) if name in columns else name
        for name in rows.columns
    )
    return rows.select("*", barrier).select(*output_cols)


def drop_duplicate_rows(rows: DataFrame) -> DataFrame:
    """Deduplicate on all columns, treating nulls as equal.

    Duplicates are combined map-side and the shuffle key is the entire row, so neither a heavily
    duplicated row nor a hot key causes skew.
    """
    return rows.distinct()


def clean_rows(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Drop null-key rows and exact duplicates. Distinct rows that share a key are all kept."""
    return drop_duplicate_rows(require_key(raw, spec.key))


def parse_values(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse the table's decimal-comma string columns as numbers."""
    return rows.withColumns(
        {name: parse_decimal_comma(name) for name in spec.decimal_comma}
    )


def nullify_out_of_bounds(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Replace out-of-bounds values with null, preserving the rest of the row."""
    return rows.withColumns(
        {
            name: null_if_out_of_bounds(name, bounds)
            for name, bounds in spec.bounds.items()
        }
    )


def repair_values(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse values, then nullify those out of bounds. The row count is unchanged."""
    return nullify_out_of_bounds(parse_values(rows, spec), spec)


def to_silver(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Clean rows, then repair values. Duplicates introduced by the repair are kept."""
    return repair_values(clean_rows(raw, spec), spec)


def nullify_empty_strings(rows: DataFrame) -> DataFrame:
    """Replace empty strings with null, consistent with CSV files and partition directories."""
    string_cols = [name for name, dtype in rows.dtypes if dtype == "string"]
    return rows.withColumns({name: empty_to_null(name) for name in string_cols})


def handle_missing(
    rows: DataFrame,
    required_cols: Sequence[str],
    defaults: Mapping[str, int | float | str],
) -> DataFrame:
    """Drop rows missing a required value, fill other nulls, and count the fills in ``n_filled``."""
    filled_cols = {name: coalesce(name, lit(value)) for name, value in defaults.items()}
    n_filled = reduce(add, (indicator(isnull(name)) for name in defaults), lit(0))
    valid_df = require_key(rows, *required_cols) if required_cols else rows
    return valid_df.withColumns({**filled_cols, "n_filled": n_filled})


def drop_invalid_rows(rows: DataFrame, rules: Rules) -> DataFrame:
    """Keep the rows that pass every rule. A rule that evaluates to null counts as failed."""
    return rows.filter(reduce(and_, rules.values()))


def first_failed_rule(rules: Rules) -> Column:
    """Return the name of the first rule a row fails, or null for a valid row."""
    return coalesce(
        *(when(~rule.eqNullSafe(True), name) for name, rule in rules.items())
    )
