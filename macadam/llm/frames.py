"""Spark utilities shared by the corpus operators."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bitwise_not,
    broadcast,
    col,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)

from macadam.llm.arrays import counts_to_offsets
from macadam.llm.steps import stored_by_spark
from macadam.operators.joins import lookup_join

Value = TypeVar("Value")

# Bytes of text a task processes at a time, sized so that its arrays fit in the CPU cache.
CHUNK_BYTES = 512 * 1024


def aggregate_for_skew_join(df: DataFrame, key: str, *agg_exprs: Column) -> DataFrame:
    """Aggregate by an integer ``key`` for a join back to rows that may be skewed on that key.

    Spark only splits skewed join keys if both sides are shuffled for that join. Grouping by the
    key's bitwise complement forces another shuffle of the small aggregated side.
    """
    complement = bitwise_not(key)
    return df.groupBy(complement.alias(key)).agg(*agg_exprs).withColumn(key, complement)


def broadcast_model(spark: SparkSession, model: Value) -> Callable[[], Value]:
    """Broadcast a bounded-size model, including its classes, and return a getter for tasks."""
    broadcast_var = spark.sparkContext.broadcast(cloudpickle.dumps(model))
    cache = []

    def get_model() -> Value:
        if not cache:
            cache.append(pickle.loads(broadcast_var.value))
        return cache[0]

    return get_model


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def get_chunk_slices(texts: pa.Array) -> list[slice]:
    """Return slices of about ``CHUNK_BYTES`` each, without splitting individual texts."""
    starts = counts_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(starts // CHUNK_BYTES)) + 1).tolist(),
        len(texts),
    ]
    return [slice(start, end) for start, end in zip(boundaries, boundaries[1:])]


def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a task's rows in chunks with about ``CHUNK_BYTES`` in the ``text`` column."""
    for batch in batches:
        for chunk_slice in get_chunk_slices(batch["text"]):
            yield batch[chunk_slice]


def map_texts(
    batch_fn: Callable[..., pa.Array],
    return_type: str,
    text: Column,
    *extra_cols: Column,
) -> Column:
    """Apply ``batch_fn`` to one chunk of texts at a time, returning a column of ``return_type``."""

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        slices = get_chunk_slices(columns[0])
        return pa.concat_arrays(
            [
                batch_fn(*(column[chunk_slice] for column in columns))
                for chunk_slice in slices
            ]
        )

    # Marked nondeterministic only to stop Spark from re-evaluating the UDF for a filter on it.
    return arrow_udf(apply_in_chunks, return_type).asNondeterministic()(
        text, *extra_cols
    )


def document_key() -> dict[str, Column]:
    """Return a composite key that distinguishes documents even with duplicate or null ids."""
    return {"doc_id": col("doc_id"), "text_hash": xxhash64("text")}


def get_unused_column_name(df: DataFrame, base_name: str) -> str:
    """Prefix ``base_name`` with underscores until it does not collide with a column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name = f"_{base_name}"
    return base_name


def join_annotations(
    docs: DataFrame, key_exprs: Mapping[str, Column], annotations_df: DataFrame
) -> DataFrame:
    """Left join ``docs`` to a materialized ``annotations_df`` that has one row per key.

    ``key_exprs`` maps each key column of ``annotations_df`` to the expression that computes it
    from a document. The join is null-safe.
    """
    temp_names = {
        name: get_unused_column_name(docs, f"_key_{name}") for name in key_exprs
    }
    keyed_df = docs.withColumns(
        {temp_names[name]: expr for name, expr in key_exprs.items()}
    )
    keyed_df = keyed_df.drop(
        *(name for name in annotations_df.columns if name not in key_exprs)
    )
    join_keys = list(temp_names.values())
    joined_df = lookup_join(
        keyed_df,
        annotations_df.withColumnsRenamed(temp_names),
        join_keys,
        match_nulls=True,
    )
    return joined_df.drop(*join_keys)


def with_prefix_sum(df: DataFrame, amount: Column, output_col: str) -> DataFrame:
    """Add the exclusive prefix sum of ``amount`` without moving all rows to a single partition."""
    position_cols = {
        "_part": spark_partition_id(),
        "_row": monotonically_increasing_id(),
    }
    indexed_df = stored_by_spark(
        df.withColumns(position_cols).withColumn("_amount", amount), "placed"
    )

    def sum_preceding(window: Window) -> Column:
        return F.sum("_amount").over(window) - col("_amount")

    # One row per partition.
    totals_df = indexed_df.groupBy("_part").agg(F.sum("_amount").alias("_amount"))
    offsets_df = totals_df.select(
        "_part", sum_preceding(Window.orderBy("_part")).alias("_base")
    )
    prefix_sum = col("_base") + sum_preceding(
        Window.partitionBy("_part").orderBy("_row")
    )
    return indexed_df.join(broadcast(offsets_df), "_part").select(
        *df.columns, prefix_sum.alias(output_col)
    )


def split_into_blocks(df: DataFrame, row_size: Column, limit: int) -> list[DataFrame]:
    """Split ``df`` into blocks whose total ``row_size`` exceeds ``limit`` by less than one row."""
    total_size = df.agg(F.sum(row_size)).first()[0] or 0
    if total_size <= limit:
        return [df]
    indexed_df = stored_by_spark(with_prefix_sum(df, row_size, "_start"), "blocks")
    row_start = col("_start")
    return [
        indexed_df.filter(
            (row_start >= block_start) & (row_start < block_start + limit)
        ).drop("_start")
        for block_start in range(0, total_size + 1, limit)
    ]
