"""Top-N items per user by dot product, without materializing the full cross join."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from macadam.operators.joins import lookup_join

_SCORES_IN_MEMORY = 1_000_000


def recommend_top_items(
    users: DataFrame,
    items: DataFrame,
    seen: DataFrame,
    n: int,
    users_per_block: int = 10_000,
    items_per_block: int = 20_000,
) -> DataFrame:
    """Return each user's top ``n`` items not in ``seen``, with ``position`` and ``score``.

    ``users`` and ``items`` are stored or checkpointed tables with an id and a ``vector`` column.

    The result is exact. Scores come from block matrix multiplication, and each task emits only
    its top ``n`` items per user. Seen items are collected per item block, which bounds the list
    size. Neither a very active user nor a large catalog can therefore overload a task.
    """
    n_item_blocks = max(math.ceil(items.count() / items_per_block), 1)
    n_user_blocks = max(math.ceil(users.count() / users_per_block), 1)

    items = items.withColumn("item_block", _block_id("item", n_item_blocks))
    seen_items = (
        lookup_join(
            seen.select("user", "item"), items.drop("vector"), ["item"], "inner"
        )
        .groupBy("user", "item_block")
        .agg(collect_set("item").alias("seen"))
    )
    user_blocks = (
        users.withColumn("item_block", _explode_block_ids(n_item_blocks))
        .join(seen_items, ["user", "item_block"], "left")
        .withColumn("user_block", _block_id("user", n_user_blocks))
    )
    item_blocks = items.withColumn("user_block", _explode_block_ids(n_user_blocks))

    candidates = _top_n_per_block(user_blocks, item_blocks, n)
    if n_item_blocks == 1:
        return candidates
    window = Window.partitionBy("user").orderBy(desc("score"), "item")
    return candidates.withColumn("position", row_number().over(window)).filter(
        col("position") <= n
    )


def _block_id(key: str, n_blocks: int) -> Column:
    return pmod(xxhash64(key), lit(n_blocks)).cast("int")


def _explode_block_ids(n_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(n_blocks - 1)))


def _top_n_per_block(
    user_blocks: DataFrame, item_blocks: DataFrame, n: int
) -> DataFrame:
    """Return each user's top ``n`` unseen items within each item block.

    Nested functions are serialized by value, so executors do not need this package installed.
    """

    def to_matrix(table: pa.Table) -> np.ndarray:
        return (
            table["vector"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(table), -1)
        )

    def select_top_n(users: pa.Table, items: pa.Table) -> pa.Table:
        items = items.sort_by("item")
        item_ids = items["item"].to_numpy()
        limit = min(n, len(items))
        top_idx = np.empty((len(users), limit), dtype=np.int64)
        top_scores = np.empty((len(users), limit))

        batch_size = _SCORES_IN_MEMORY // (len(items) + 1) + 1
        for start in range(0, len(users) if limit else 0, batch_size):
            batch = slice(start, start + batch_size)
            scores = to_matrix(users[batch]) @ to_matrix(items).T
            seen = users[batch]["seen"].combine_chunks()
            seen_idx = np.searchsorted(item_ids, seen.flatten().to_numpy())
            scores[seen.value_parent_indices().to_numpy(), seen_idx] = -np.inf
            top_idx[batch] = np.argpartition(scores, -limit, axis=1)[:, -limit:]
            top_scores[batch] = np.take_along_axis(scores, top_idx[batch], axis=1)

        order = np.argsort(-top_scores, axis=1)
        top_idx, top_scores = (
            np.take_along_axis(array, order, axis=1) for array in (top_idx, top_scores)
        )
        user_idx, position = np.nonzero(np.isfinite(top_scores))
        return pa.table(
            {
                "user": users["user"].take(user_idx),
                "position": (position + 1).astype(np.int32),
                "item": item_ids[top_idx[user_idx, position]],
                "score": top_scores[user_idx, position],
            }
        )

    block_keys = ["user_block", "item_block"]
    cogrouped = user_blocks.groupBy(*block_keys).cogroup(
        item_blocks.groupBy(*block_keys)
    )
    return cogrouped.applyInArrow(
        select_top_n, "user bigint, position int, item bigint, score double"
    )
