"""Counts, rates, shares and deduplication by key. All aggregate map-side before the shuffle."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    collect_list,
    count,
    count_if,
    floor,
    isnull,
    lit,
    log2,
    max_by,
    struct,
    when,
)

from macadam.functions import ColumnOrName, as_column
from macadam.functions.numbers import percent, rounded_percent, total
from macadam.operators.joins import join_on


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def union_with_label(tables: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union tables, prepending a ``label_col`` column with each row's source table name."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in tables.items()
    )


def count_by(
    df: DataFrame, group_cols: Sequence[ColumnOrName], count_col: str = "n"
) -> DataFrame:
    """Count rows per group. Null keys form their own group."""
    return df.groupBy(*group_cols).agg(count("*").alias(count_col))


def sum_by(
    df: DataFrame, group_cols: Sequence[ColumnOrName], *measures: str
) -> DataFrame:
    """Sum measures per group, keeping their column names."""
    return df.groupBy(*group_cols).agg(*(total(name).alias(name) for name in measures))


def exact_mean_by(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    count_col: str = "n",
    mean_col: str = "mean",
) -> DataFrame:
    """Return each group's row count and the order-independent mean of ``value_col``.

    Values must be positive and finite. The low bits of a floating-point sum depend on row order,
    which could make equal means differ. To avoid this, values of similar magnitude are summed as
    integer multiples of a power of two and rounded only at the end.
    """
    decimal_type = "decimal(38,0)"
    exponent = floor(log2(value_col) / 8) * 8 - 53
    mantissa = (
        (F.col(value_col) / F.pow(lit(2), exponent)).cast("bigint").cast(decimal_type)
    )
    partial_sums = df.groupBy(*group_cols, exponent.alias("exponent")).agg(
        count("*").alias("n"), F.sum(mantissa).alias("sum")
    )
    base_exponent = F.max("exponent") - 16

    def add_partial_sum(acc: Column, partial: Column) -> Column:
        shift = (partial["exponent"] - base_exponent).cast("int")
        factor = call_function("shiftleft", lit(1).cast("bigint"), F.abs(shift))
        scaled = when(shift >= 0, partial["sum"] * factor).when(shift < -62, 0)
        return acc + scaled.otherwise((partial["sum"] / factor).cast(decimal_type))

    scaled_sum = aggregate(
        collect_list(struct("exponent", "sum")),
        lit(0).cast(decimal_type),
        add_partial_sum,
    )
    mean = (scaled_sum / F.sum("n")).cast("double") * F.pow(lit(2), base_exponent)
    return partial_sums.groupBy(*group_cols).agg(
        F.sum("n").alias(count_col), mean.alias(mean_col)
    )


def rate_by(
    df: DataFrame,
    group_cols: Sequence[ColumnOrName],
    condition: Column,
    count_col: str = "n",
    rate_col: str = "pct",
) -> DataFrame:
    """Return each group's row count and percentage matching ``condition``; null counts as false."""
    n_rows = count("*")
    return df.groupBy(*group_cols).agg(
        n_rows.alias(count_col),
        rounded_percent(count_if(condition), n_rows).alias(rate_col),
    )


def grand_total(df: DataFrame, measure: str) -> Column:
    """Return the sum of ``measure`` over ``df`` as a scalar subquery, usable in any DataFrame."""
    return df.agg(F.sum(measure)).scalar()


def with_share(
    df: DataFrame,
    group_cols: Sequence[str],
    measure: str,
    share_col: str,
    of: DataFrame | None = None,
) -> DataFrame:
    """Add ``measure`` as a percentage of its group total in ``of``, which defaults to ``df``."""
    totals = (
        (df if of is None else of)
        .groupBy(*group_cols)
        .agg(F.sum(measure).alias(share_col))
    )
    return join_on(df, totals, group_cols, match_nulls=True).withColumn(
        share_col, percent(measure, share_col)
    )


def crosstab_counts(column: str, values: Sequence[int | str]) -> list[Column]:
    """Build counts named ``<column>_<value>``, and ``<column>_other`` for null or other values."""
    col = F.col(column)
    value_counts = [
        count_if(col == value).alias(f"{column}_{value}") for value in values
    ]
    return [
        *value_counts,
        count_if(col.isNull() | ~col.isin(*values)).alias(f"{column}_other"),
    ]


def first_per_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` of the first row per key, ordered by them ascending with nulls last."""
    sort_cols = [
        col for name in columns for col in (isnull(name).alias(f"no_{name}"), name)
    ]
    first_df = df.groupBy(*keys).agg(F.min(struct(*sort_cols)).alias("first"))
    return first_df.select(*keys, *(f"first.{name}" for name in columns))


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by key, keeping the full row with the highest ``version_cols``."""
    values = struct(*(name for name in df.columns if name not in keys))
    version = struct(*map(as_column, version_cols))
    latest_df = df.groupBy(*keys).agg(max_by(values, version).alias("latest"))
    return latest_df.select(*keys, "latest.*").select(*df.columns)
