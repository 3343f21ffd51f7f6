"""Item co-occurrence counts, computed without shuffling a row per user and item pair."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, lit, pmod, stack, xxhash64

from macadam.operators.aggregates import sum_by

_PAIRS_IN_MEMORY = 2_000_000


def count_cooccurrences(
    likes: DataFrame,
    n_items: int,
    min_count: int = 1,
    items_per_block: int = 2_000,
    likes_per_task: int = 1_000_000,
) -> DataFrame:
    """Count the users (``n_common``) shared by each (``item``, ``other``) pair.

    Pairs with at least ``min_count`` users are returned in both directions. ``likes`` must be a
    materialized table of distinct (``user``, ``item``) rows, with about ``n_items`` items.

    The result is exact. Each user's items are collected per item block, which bounds the list size
    even for very active users. A task builds the co-occurrence matrix for one user shard and one
    pair of blocks and emits only the counts, so popular items do not cause skew.
    """
    n_blocks = max(math.ceil(n_items / items_per_block), 1)
    n_shards = max(math.ceil(likes.count() / n_blocks / likes_per_task), 1)
    block = pmod(xxhash64("item"), lit(n_blocks)).alias("block")
    baskets = likes.groupBy("user", block).agg(collect_list("item").alias("items"))
    block_pairs = (
        baskets.join(baskets.toDF("user", "other_block", "others"), "user")
        .filter(col("block") <= col("other_block"))
        .withColumn("shard", pmod(xxhash64("user"), lit(n_shards)))
    )
    min_partial_count = min_count if n_shards == 1 else 1

    def count_pairs(group: pa.Table) -> pa.Table:
        item_lists, other_lists = (
            group[name].combine_chunks() for name in ("items", "others")
        )
        items, rows = np.unique(item_lists.flatten().to_numpy(), return_inverse=True)
        others, columns = np.unique(
            other_lists.flatten().to_numpy(), return_inverse=True
        )
        sizes = other_lists.value_lengths().to_numpy().astype(np.int64)
        user_idx = item_lists.value_parent_indices().to_numpy()
        starts = (sizes.cumsum() - sizes)[user_idx]
        n_pairs = sizes[user_idx]

        matrix = np.zeros((len(items), len(others)), np.int64)
        splits = np.flatnonzero(np.diff(n_pairs.cumsum() // _PAIRS_IN_MEMORY)) + 1
        for row, start, n in zip(
            *(np.split(array, splits) for array in (rows, starts, n_pairs))
        ):
            other_idx = np.repeat(start - n.cumsum() + n, n) + np.arange(n.sum())
            np.add.at(
                matrix.ravel(), np.repeat(row * len(others), n) + columns[other_idx], 1
            )
        if group["block"][0] == group["other_block"][0]:
            matrix = np.triu(matrix, 1)
        row, column = np.nonzero(matrix >= min_partial_count)
        return pa.table(
            {"a": items[row], "b": others[column], "n_common": matrix[row, column]}
        )

    block_pairs = block_pairs.groupBy("block", "other_block", "shard")
    partial_counts = block_pairs.applyInArrow(
        count_pairs, "a bigint, b bigint, n_common bigint"
    )
    pairs = sum_by(partial_counts, ["a", "b"], "n_common").filter(
        col("n_common") >= min_count
    )
    symmetric_pairs = stack(lit(2), "a", "b", "b", "a").alias("item", "other")
    return pairs.select(symmetric_pairs, "n_common")
