"""Bitmaps of non-negative integers, for filtering a table without shuffling it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    lit,
    map_from_entries,
    sequence,
    struct,
    transform,
    try_element_at,
)

_WORD_BITS = 64
_BLOCK_WORDS = 128
_BLOCK_BITS = _BLOCK_WORDS * _WORD_BITS


def bitmap_bytes(highest: int) -> int:
    """Return the maximum size in bytes of a bitmap with values up to ``highest``."""
    return (highest // _BLOCK_BITS + 1) * _BLOCK_BITS // 8


def bitmap_filter(
    df: DataFrame,
    members: DataFrame,
    key: Column,
    group_cols: Sequence[str] = (),
    keep_members: bool = True,
) -> DataFrame:
    """Filter ``df`` by whether its ``key`` and ``group_cols`` occur in ``members``.

    This is an exact semi join, or an anti join if ``keep_members`` is false. It broadcasts one
    bitmap per group. Bitmap size depends on the maximum key rather than the number of members,
    and the caller must keep it bounded.
    """
    block = call_function("div", key, lit(_BLOCK_BITS)).alias("_block")
    word_idx = call_function("div", key % _BLOCK_BITS, lit(_WORD_BITS)).cast("int")
    mask = call_function(
        "shiftleft", lit(1).cast("bigint"), (key % _WORD_BITS).cast("int")
    )

    words = members.groupBy(*group_cols, block, word_idx.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    sparse = map_from_entries(collect_list(struct("_word", "_bits"))).alias("_bits")
    word_indices = sequence(lit(0), lit(_BLOCK_WORDS - 1))
    dense = transform(
        word_indices, lambda i: coalesce(try_element_at("_bits", i), lit(0))
    )
    blocks = words.groupBy(*group_cols, "_block").agg(sparse).withColumn("_bits", dense)

    joined_df = df.select("*", block).join(
        broadcast(blocks), [*group_cols, "_block"], "left"
    )
    is_member = coalesce(col("_bits")[word_idx].bitwiseAND(mask), lit(0)) != 0
    return joined_df.filter(is_member if keep_members else ~is_member).select(
        *df.columns
    )
