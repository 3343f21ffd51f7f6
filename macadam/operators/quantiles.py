"""Per-group quantiles and outlier detection with Tukey fences."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    floor,
    isnan,
    isnotnull,
    lit,
    log1p,
    monotonically_increasing_id,
    percentile_approx,
    signum,
    when,
)

from macadam.functions import ColumnOrName, as_column
from macadam.operators.joins import lookup_join
from macadam.sources.scratch import checkpoint

QUARTILES = {"q1": 0.25, "q3": 0.75}

_BINS_PER_LOG_UNIT = 256
_BINS_PER_SPLIT = 4096


def exact_quantiles(
    df: DataFrame,
    groups: Sequence[str],
    value: ColumnOrName,
    quantiles: Mapping[str, float],
    values_per_task: int = 200_000,
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles per group. Null counts as a group.

    Spark's ``percentile`` holds all values of a group in one task's memory. This function builds
    a logarithmic histogram instead and keeps only the bins that contain a target rank. Those bins
    are subdivided until each has one distinct value or at most ``values_per_task`` values, and only
    then are their values sorted. ``df`` is scanned once per pass, so it should be materialized.
    """
    value_col = col("_value")
    candidates = df.select(
        *groups,
        as_column(value).cast("double").alias("_value"),
        lit(0).alias("_parent"),
        lit(0).alias("_below"),
        lit(None).cast("bigint").alias("_size"),
    ).filter(value_col.isNotNull() & ~isnan(value_col))

    bin_index = floor(signum(value_col) * log1p(F.abs(value_col)) * _BINS_PER_LOG_UNIT)
    while True:
        binned = candidates.withColumn("_bin", bin_index)
        target_bins = _find_quantile_bins(binned, groups, quantiles.values())
        target_bins = checkpoint(
            target_bins.withColumn("_id", monotonically_increasing_id())
        )
        keys = [*groups, "_parent", "_bin"]
        matched = lookup_join(
            binned.select(*keys, value_col),
            target_bins,
            keys,
            "inner",
            match_nulls=True,
        )
        candidates = matched.withColumn("_parent", col("_id"))

        low, high = col("_low"), col("_high")
        if target_bins.filter((col("_n") > values_per_task) & (low < high)).isEmpty():
            break
        bin_index = when(
            low < high, floor((value_col - low) / (high - low) * _BINS_PER_SPLIT)
        )

    final_bins = _find_quantile_bins(
        candidates.withColumn("_bin", value_col), groups, quantiles.values()
    )
    return final_bins.groupBy(*groups).agg(
        *(_interpolate(fraction).alias(name) for name, fraction in quantiles.items())
    )


def _find_quantile_bins(
    binned: DataFrame, groups: Sequence[str], fractions: Iterable[float]
) -> DataFrame:
    """Return the bins that contain a target rank.

    ``_n`` counts the values in the bin, ``_below`` those below it and ``_size`` those in its group.
    """
    bins = binned.groupBy(*groups, "_parent", "_below", "_size", "_bin").agg(
        count("*").alias("_n"),
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
    )
    parent_window = Window.partitionBy(*groups, "_parent").orderBy("_bin")
    n_cumulative, n_total = (
        F.sum("_n").over(parent_window.rowsBetween(Window.unboundedPreceding, end))
        for end in (Window.currentRow, Window.unboundedFollowing)
    )
    ranked_bins = bins.withColumns(
        {
            "_below": col("_below") + n_cumulative - col("_n"),
            "_size": coalesce("_size", n_total),
        }
    )
    conditions = (
        _bin_contains_rank(round_fn, fraction)
        for fraction in fractions
        for round_fn in (floor, ceil)
    )
    return ranked_bins.filter(reduce(or_, conditions))


def _quantile_position(fraction: float) -> Column:
    return (col("_size") - 1) * fraction


def _bin_contains_rank(round_fn: Callable[[Column], Column], fraction: float) -> Column:
    return (round_fn(_quantile_position(fraction)) - col("_below")).between(
        0, col("_n") - 1
    )


def _interpolate(fraction: float) -> Column:
    low, high = (
        F.max(when(_bin_contains_rank(round_fn, fraction), col("_low")))
        for round_fn in (floor, ceil)
    )
    weight = F.max(_quantile_position(fraction) % 1)
    return when(low == high, low).otherwise(low + weight * (high - low))


def approx_quantiles(
    df: DataFrame,
    groups: Sequence[str],
    value: ColumnOrName,
    quantiles: Mapping[str, float],
    rank_error: float = 0.001,
) -> DataFrame:
    """Return each group's count ``n`` and approximate quantiles, accurate to ``rank_error``."""
    estimates = percentile_approx(
        value, list(quantiles.values()), round(1 / rank_error)
    )
    quantile_columns = (
        estimates[index].alias(name) for index, name in enumerate(quantiles)
    )
    return df.groupBy(*groups).agg(count(value).alias("n"), *quantile_columns)


def tukey_fences(quartiles: DataFrame, iqr_multiplier: float = 1.5) -> DataFrame:
    """Add ``low_fence`` and ``high_fence`` at ``iqr_multiplier`` times the IQR beyond q1 and q3.

    The result is checkpointed eagerly because approximate quartiles can differ slightly between
    evaluations.
    """
    q1, q3 = col("q1"), col("q3")
    margin = iqr_multiplier * (q3 - q1)
    return checkpoint(
        quartiles.withColumns({"low_fence": q1 - margin, "high_fence": q3 + margin})
    )


def find_outliers(
    df: DataFrame, fences: DataFrame, groups: Sequence[str], value: str
) -> DataFrame:
    """Return rows strictly outside their group's fences, with the fences and a low/high ``side``."""
    side = when(col(value) < col("low_fence"), "low")
    side = side.when(col(value) > col("high_fence"), "high")
    joined = lookup_join(df, fences, groups, "inner", match_nulls=True)
    return joined.withColumn("side", side).filter(isnotnull("side"))
