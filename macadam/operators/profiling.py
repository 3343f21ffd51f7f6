"""Data quality profiles, each computed in a single pass over its table.

The ``*_measures`` functions return aggregate expressions. The profiles here evaluate them
directly; a silver load collects the same expressions as observed metrics while writing.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat_ws,
    count,
    count_if,
    get,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    spark_partition_id,
    stddev_samp,
    struct,
    try_add,
    when,
    xxhash64,
)

from macadam.functions.numbers import parse_decimal_comma, percent, total
from macadam.operators.aggregates import (
    count_by,
    grand_total,
    sum_by,
    union_all,
    with_share,
)
from macadam.operators.cleaning import drop_duplicate_rows, require_key
from macadam.operators.joins import lookup_join
from macadam.sources.scratch import checkpoint
from macadam.spec import TableSpec

ROW_COUNT_COLUMN = "_copies"

# HyperLogLog sketches of 2**14 registers have a standard error of 0.8 percent.
SKETCH_BITS = 14
_SKETCH_MERGE_BUCKETS = 256


def _named_struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def _aggregate_to_rows(rows: DataFrame, records: Column) -> DataFrame:
    return rows.agg(records.alias("records")).select(inline("records"))


def count_row_occurrences(rows: DataFrame) -> DataFrame:
    """Return the distinct rows with their occurrence counts in ``ROW_COUNT_COLUMN``."""
    return count_by(rows, rows.columns, ROW_COUNT_COLUMN)


def cleaning_measures(key: str) -> list[Column]:
    """Build the cleaning metrics to aggregate over the output of ``count_row_occurrences``."""
    n_rows = total(ROW_COUNT_COLUMN)
    n_distinct = count("*")
    n_clean = count(key)
    return [
        n_rows.alias("n_rows"),
        (n_rows - n_distinct).alias("n_duplicates"),
        (n_distinct - n_clean).alias("n_keyless"),
        (n_rows - n_clean).alias("n_removed"),
        n_clean.alias("n_clean"),
    ]


def cleaning_audit(raw_df: DataFrame, key: str) -> DataFrame:
    """Return one row with the total, duplicate, distinct null-key, removed and clean row counts."""
    return count_row_occurrences(raw_df).agg(*cleaning_measures(key))


def null_measures(columns: Iterable[str]) -> Column:
    n_rows = count("*")
    return array(
        *(
            _named_struct(
                column_name=lit(name), n_rows=n_rows, n_nulls=n_rows - count(name)
            )
            for name in columns
        )
    )


def null_profile(rows: DataFrame) -> DataFrame:
    """Count rows and nulls per column. NaN and sentinel codes do not count as null."""
    return _aggregate_to_rows(rows, null_measures(rows.columns))


def summary_measures(columns: Iterable[str]) -> Column:
    return array(
        *(
            _named_struct(
                column_name=lit(name),
                n=count(name),
                mean=avg(name),
                stddev=stddev_samp(name),
                min_value=F.min(name).cast("double"),
                max_value=F.max(name).cast("double"),
            )
            for name in columns
        )
    )


def numeric_summary(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return the count, mean, sample standard deviation, min and max of each numeric column."""
    return _aggregate_to_rows(rows, summary_measures(columns))


def outlier_audit(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Count missing, unparseable, out-of-range and valid values per bounded column of raw rows."""
    parsed_columns = {
        f"_{name}": (
            parse_decimal_comma(name) if name in spec.decimal_comma else col(name)
        )
        for name in spec.bounds
    }
    records = []
    for name, (low, high) in spec.bounds.items():
        parsed = col(f"_{name}")
        records.append(
            _named_struct(
                column_name=lit(name),
                n_missing=count("*") - count(name),
                n_unreadable=count(name) - count(parsed),
                n_below=count_if(parsed < low),
                n_above=count_if(parsed > high),
                n_kept=count_if(parsed.between(low, high)),
            )
        )
    return _aggregate_to_rows(rows.withColumns(parsed_columns), array(*records))


def code_frequencies(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count and percentage of each ``code``, including null, per categorical column.

    All ``columns`` must have the same data type.
    """
    codes = rows.unpivot([], list(columns), "column_name", "code")
    counts = count_by(codes, ["column_name", "code"])
    return counts.withColumn(
        "pct", percent("n", grand_total(counts, "n") / len(columns))
    )


def code_drift(rows: DataFrame, columns: Sequence[str], period: str) -> DataFrame:
    """Measure each categorical column's distribution drift since the previous ``period``.

    ``pct_moved`` is the total variation distance: the percentage of rows that would have to change
    code to restore the previous distribution. ``n_new_codes`` and ``n_lost_codes`` count the codes
    present in only one of the two periods. A period is omitted if the previous one has no rows.
    """
    codes = require_key(rows, period).unpivot(
        period, list(columns), "column_name", "code"
    )
    counts = checkpoint(count_by(codes, ["column_name", period, "code"]))
    shares = with_share(counts, ["column_name", period], "n", "pct")
    lagged = shares.withColumn(period, try_add(period, lit(1))).withColumnRenamed(
        "pct", "was"
    )
    paired = sum_by(
        union_all([shares, lagged]), ["column_name", period, "code"], "pct", "was"
    )

    current_pct = col("pct")
    previous_pct = col("was")
    drift = paired.groupBy("column_name", period).agg(
        (F.sum(F.abs(current_pct - previous_pct)) / 2).alias("pct_moved"),
        count_if(previous_pct == 0).alias("n_new_codes"),
        count_if(current_pct == 0).alias("n_lost_codes"),
        ((F.max(current_pct) > 0) & (F.max(previous_pct) > 0)).alias("_comparable"),
    )
    return drift.filter("_comparable").drop("_comparable")


def group_cardinality(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row with ``n_rows`` and each ``n_<column>_groups``. Null counts as a group."""
    grouping_sets = [[name] for name in columns]
    groups = rows.groupingSets(grouping_sets, *columns).agg(
        count("*").alias("_n"),
        *((grouping(name) == 0).alias(f"_by_{name}") for name in columns),
    )
    return groups.agg(
        total(when(col(f"_by_{columns[0]}"), col("_n"))).alias("n_rows"),
        *(count_if(f"_by_{name}").alias(f"n_{name}_groups") for name in columns),
    )


def approx_distinct_profile(rows: DataFrame) -> DataFrame:
    """Return the exact non-null count and approximate distinct count of each column.

    Only sketches are shuffled. They are merged in two stages because a large scan produces too
    many for a single task.
    """
    sketches = (
        _named_struct(
            column_name=lit(name),
            n_values=count(name),
            sketch=hll_sketch_agg(name, SKETCH_BITS),
        )
        for name in rows.columns
    )
    hashed = rows.select(
        *(when(isnotnull(name), xxhash64(name)).alias(name) for name in rows.columns),
        pmod(spark_partition_id(), lit(_SKETCH_MERGE_BUCKETS)).alias("_merger"),
    )
    # An all-null row does not affect the counts, but lets an empty table report its columns.
    padding = rows.sparkSession.range(0, 1, 1, 1).select(lit(0).alias("_merger"))
    padded = hashed.unionByName(padding, allowMissingColumns=True)
    merged = padded.groupBy("_merger").agg(array(*sketches).alias("records"))
    return (
        merged.select(inline("records"))
        .groupBy("column_name")
        .agg(
            F.sum("n_values").alias("n_values"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("n_distinct"),
        )
    )


def approx_quantile_profile(
    rows: DataFrame,
    columns: Iterable[str],
    percents: Sequence[int],
    rank_error: float = 0.0002,
) -> DataFrame:
    """Estimate each numeric column's percentiles, with a relative error of ``rank_error``."""
    fractions = [pct / 100 for pct in percents]
    sketches = (
        _named_struct(
            column_name=lit(name),
            n=count(name),
            values=percentile_approx(
                col(name).cast("double"), fractions, int(1 / rank_error)
            ),
        )
        for name in columns
    )
    exploded = _aggregate_to_rows(rows, array(*sketches)).select(
        "*", posexplode(lit(list(percents))).alias("index", "percent")
    )
    return exploded.select(
        "column_name", "percent", "n", get("values", "index").alias("value")
    )


def key_conflicts(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys that have conflicting rows, with ``n_versions`` and ``differing_columns``.

    A first pass reads only the key columns to find the few duplicate keys. For those, a column
    differs if its min and max differ or if it mixes null and non-null values. This avoids
    collecting the versions of a key or comparing them pairwise.
    """
    keyed = require_key(rows, *keys)
    duplicate_keys = (
        count_by(keyed, keys, ROW_COUNT_COLUMN)
        .filter(col(ROW_COUNT_COLUMN) > 1)
        .drop(ROW_COUNT_COLUMN)
    )
    candidates = lookup_join(keyed, checkpoint(duplicate_keys), keys, "left_semi")

    n_versions = count("*")
    differing = (
        when(
            (F.min(name) != F.max(name)) | count(name).between(1, n_versions - 1), name
        )
        for name in rows.columns
        if name not in keys
    )
    versions = drop_duplicate_rows(candidates).groupBy(*keys)
    return versions.agg(
        n_versions.alias("n_versions"),
        concat_ws(",", *differing).alias("differing_columns"),
    ).filter(col("n_versions") > 1)
