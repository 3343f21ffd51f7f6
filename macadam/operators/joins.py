"""Row-level joins that tolerate skewed join keys.

Prefer aggregating both sides before joining; these operators are for results that keep every
row. Spark's AQE skew join optimization is not enough here, since it does not apply when one side
comes directly from an aggregation or the output feeds another join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from macadam.runtime import get_shuffle_partitions

BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024
SALTS_PER_PARTITION = 16
SALT_COLUMN = "_slice"
_SALT_COUNT_COLUMN = "_slices"

_KEYS_PER_CELL_BITS = 10
_MAX_KEY_CELLS = 10_000
_MAX_KEY_RANGES = 64


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    match_nulls: bool = False,
) -> DataFrame:
    """Inner- or left-join on same-named keys, using null-safe equality if ``match_nulls``."""
    if not match_nulls:
        return left.join(right, list(keys), how)
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


@dataclass(frozen=True)
class HotKeys:
    """Join keys that would overload a shuffle partition, with the number of salts for each.

    With P shuffle partitions, a key is hot if it accounts for more than 1 / 2P of the rows, so
    there are fewer than 2P hot keys regardless of table size. A salt bucket is 1/16 of an average
    partition, which keeps partitions balanced even when several buckets hash to the same one.
    """

    keys: tuple[str, ...]
    slices: DataFrame | None

    @classmethod
    def find(
        cls, df: DataFrame, keys: Sequence[str], fraction: float = 0.01
    ) -> HotKeys:
        """Detect hot keys from a sample. Sampling affects only partitioning, never join results."""
        spark = df.sparkSession
        counts = df.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
        share = col("count") / counts.agg(F.sum("count")).scalar()
        n_salts = ceil(
            share * get_shuffle_partitions(spark) * SALTS_PER_PARTITION
        ).alias(_SALT_COUNT_COLUMN)
        is_hot = col(_SALT_COUNT_COLUMN) > SALTS_PER_PARTITION / 2
        hot_keys = counts.select(*keys, n_salts).filter(is_hot).toArrow()
        return cls(
            tuple(keys), spark.createDataFrame(hot_keys) if hot_keys.num_rows else None
        )

    def scatter(self, df: DataFrame) -> DataFrame:
        """Assign each row one of its key's salts, in ``SALT_COLUMN``.

        The salt is derived from the row's content and input partition, not from row order or
        randomness, so a retried task sends every row to the same partition.
        """
        row_hash = xxhash64(spark_partition_id(), *df.columns)
        salt = when(
            col(_SALT_COUNT_COLUMN) > 1, pmod(row_hash, _SALT_COUNT_COLUMN)
        ).otherwise(0)
        return (
            self._with_slices(df).withColumn(SALT_COLUMN, salt).drop(_SALT_COUNT_COLUMN)
        )

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per salt of its key, with the salt in ``SALT_COLUMN``."""
        salts = explode(sequence(lit(0).cast("bigint"), col(_SALT_COUNT_COLUMN) - 1))
        return (
            self._with_slices(df)
            .withColumn(SALT_COLUMN, salts)
            .drop(_SALT_COUNT_COLUMN)
        )

    def _with_slices(self, df: DataFrame) -> DataFrame:
        if self.slices is None:
            return df.withColumn(_SALT_COUNT_COLUMN, lit(1))
        joined_df = join_on(
            df, broadcast(self.slices), self.keys, "left", match_nulls=True
        )
        return joined_df.fillna({_SALT_COUNT_COLUMN: 1})


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    match_nulls: bool = False,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``df`` to a table of any size with few rows per key, salting hot keys to avoid skew.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. If ``df`` is expensive to
    compute, pass ``hot`` keys detected on a materialized table with the same key distribution.
    """
    hot = hot or HotKeys.find(df, keys)
    if hot.slices is None:
        return join_on(df, lookup_df, keys, how, match_nulls)
    joined_df = join_on(
        hot.scatter(df),
        hot.replicate(lookup_df),
        [*keys, SALT_COLUMN],
        how,
        match_nulls,
    )
    return joined_df.drop(SALT_COLUMN)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
    limit_bytes: int = BROADCAST_LIMIT_BYTES,
    size: int | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Enrich ``df`` from a stored or checkpointed lookup table that is usually small.

    The lookup table is measured first, unless ``size`` gives a previously measured upper bound.
    If it fits within ``limit_bytes``, it is broadcast and ``df`` is not shuffled. Otherwise this
    falls back to ``skew_join``.
    """
    if (size_in_bytes(lookup_df) if size is None else size) <= limit_bytes:
        return join_on(df, broadcast(lookup_df), keys, how, match_nulls)
    return skew_join(df, lookup_df, keys, how, match_nulls, hot)


def size_in_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of all rows serialized as JSON."""
    return df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0


def key_range_filter(df: DataFrame, key: str) -> Column:
    """Build a predicate of a few ranges covering all values of the integer ``key`` in ``df``.

    On a table sorted by that key, the predicate lets Parquet skip the data between ranges. Widely
    scattered keys produce a predicate that matches every row. Each range is evaluated for every
    row read, so ranges are not split at gaps that would skip very little data.
    """
    key_col = col(key)
    buckets = df.filter(key_col.isNotNull()).groupBy(
        shiftright(key_col, _KEYS_PER_CELL_BITS)
    )
    buckets = sorted(
        buckets.agg(F.min(key_col), F.max(key_col)).take(_MAX_KEY_CELLS + 1)
    )
    if not 0 < len(buckets) <= _MAX_KEY_CELLS:
        return lit(bool(buckets))
    _, mins, maxes = zip(*buckets)
    widest_gaps = sorted(range(1, len(buckets)), key=lambda i: maxes[i - 1] - mins[i])
    splits = [0, len(buckets)]
    covered_width = maxes[-1] - mins[0]
    for i in widest_gaps[: _MAX_KEY_RANGES - 1]:
        gap = mins[i] - maxes[i - 1]
        if gap * _MAX_KEY_RANGES < covered_width:
            break
        splits.append(i)
        covered_width -= gap
    splits.sort()
    return reduce(
        or_,
        (
            key_col.between(mins[start], maxes[end - 1])
            for start, end in zip(splits, splits[1:])
        ),
    )
