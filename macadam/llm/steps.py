"""The results of an operator's steps, as Parquet under ``spark.checkpoint.dir``.

A lost executor then costs at most the running step, and a step's shuffle files can go at its end.
"""

import math
from collections.abc import Callable, Iterator
from contextvars import ContextVar
from functools import wraps
from itertools import chain
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from macadam.runtime import settings, get_shuffle_partitions
from macadam.sources.parquet import store
from macadam.sources.scratch import create_scratch_dir
from macadam.sources.storage import Location

ArrowMapFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

# Spark's default batches of long texts would take hundreds of megabytes beside an executor's heap.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

_TARGET_FILE_BYTES = 8 * 1024 * 1024
_PARTITIONS_PER_FILE = 16

_WRITE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    **SMALL_BATCH_CONF,
}
# Most stored values are hashes, which a dictionary would only make larger.
_HASH_WRITE_OPTIONS = {"use_dictionary": False, "compression": "zstd"}

_intermediates: ContextVar[list[Location]] = ContextVar("intermediates")


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Compute ``rows`` once and return them as stored."""
    return materialize_arrow_map(rows, None, rows.schema, label)


def materialize_arrow_map(
    rows: DataFrame, task: ArrowMapFunction | None, schema: StructType | str, label: str
) -> DataFrame:
    """Store what ``task`` makes of each partition, as ``mapInArrow`` would call it.

    In a mounted folder, Hadoop without its native library starts three processes for every file,
    so the task's Python worker writes there itself. Any other store is left to Spark's own writer.
    """
    folder = _create_intermediate_dir(rows, label)
    with settings(rows.sparkSession, _WRITE_CONF):
        if mounted := folder.mounted_path():
            source = rows if task else _coalesce_small_input(rows)
            return _store_through_arrow(source, task or iter, schema, mounted)
        results = rows.mapInArrow(task, schema) if task else rows
        return store(_coalesce_small_input(results), f"{folder.path}/rows")


def stored_by_spark(rows: DataFrame, label: str) -> DataFrame:
    """Like ``stored``, for columns of any type and for operators that run no Python in tasks."""
    with settings(rows.sparkSession, _WRITE_CONF):
        return store(
            _coalesce_small_input(rows),
            f"{_create_intermediate_dir(rows, label).path}/rows",
        )


def self_contained(compute: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make a function store its result, and then remove the tables that it stored on the way."""

    @wraps(compute)
    def run(*args: object, **options: object) -> DataFrame:
        folders: list[Location] = []
        outer = _intermediates.set(folders)
        try:
            rows = compute(*args, **options)
        finally:
            _intermediates.reset(outer)
        result = stored(rows, compute.__name__.strip("_"))
        for folder in folders:
            folder.remove(recursive=True)
        return result

    return run


def _create_intermediate_dir(rows: DataFrame, label: str) -> Location:
    folder = Location(rows.sparkSession, create_scratch_dir(rows.sparkSession, label))
    _intermediates.get([]).append(folder)
    return folder


def _coalesce_small_input(rows: DataFrame) -> DataFrame:
    """Spare a step with little input from writing a file for each of many shuffle partitions."""
    tables = rows._jdf.queryExecution().analyzed().collectLeaves()
    size = sum(
        int(str(tables.apply(n).stats().sizeInBytes())) for n in range(tables.size())
    )
    n_files = max(math.ceil(size / _TARGET_FILE_BYTES), 1)
    is_small = n_files * _PARTITIONS_PER_FILE <= get_shuffle_partitions(
        rows.sparkSession
    )
    return rows.repartition(n_files) if is_small else rows


def _store_through_arrow(
    rows: DataFrame, task: ArrowMapFunction, schema: StructType | str, folder: str
) -> DataFrame:
    """Only the files that successful tasks name are read, so a repeated task does no harm."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = task(batches)
        first = next(batches, None)
        if first is not None:
            path = f"{folder}/part-{uuid4().hex}.parquet"
            with pq.ParquetWriter(path, first.schema, **_HASH_WRITE_OPTIONS) as file:
                for batch in chain([first], batches):
                    file.write_batch(batch)
            yield pa.record_batch({"path": [f"file:{path}"]})

    paths = [row.path for row in rows.mapInArrow(write, "path string").collect()]
    return rows.sparkSession.read.schema(schema).parquet(*paths or [f"file:{folder}"])
