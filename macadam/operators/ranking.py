"""Ranking and top-N operators."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, dense_rank, desc, row_number

from macadam.functions import ColumnOrName


def with_rank(
    totals: DataFrame, measure: str, groups: Sequence[str] = (), name: str = "rank"
) -> DataFrame:
    """Add a dense rank by ``measure`` in descending order.

    Each group is ranked in a single task, so pass aggregates (e.g. per department or zone) rather
    than event-level rows.
    """
    window = Window.partitionBy(*groups).orderBy(desc(measure))
    return totals.withColumn(name, dense_rank().over(window))


def top_ranked(
    totals: DataFrame, measure: str, groups: Sequence[str], max_rank: int
) -> DataFrame:
    """Add ``rank`` and keep each group's rows up to ``max_rank``, including ties.

    Spark applies the rank limit in every task before the shuffle, so groups may be of any size.
    """
    return with_rank(totals, measure, groups).filter(col("rank") <= max_rank)


def top_n(df: DataFrame, order_by: Sequence[ColumnOrName], n: int) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, with a 1-based ``position`` as the first column.

    This does not require a full sort.
    """
    position = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(position.alias("position"), "*")
