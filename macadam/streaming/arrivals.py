"""Streaming file sources and stream deduplication."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, current_timestamp, sha2, to_json, unhex
from pyspark.sql.types import StructType

from macadam.sources.delimited import CsvFormat

# By default, Spark silently skips files modified more than a week before the newest file.
_MAX_FILE_AGE = "36500d"


def read_file_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    csv_format: CsvFormat | None = None,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Stream Parquet files from a directory, or CSV files if ``csv_format`` is given.

    Subdirectories are included. Files must be added atomically, for example by moving them in.
    """
    reader = spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch,
        maxFileAge=_MAX_FILE_AGE,
        recursiveFileLookup=True,
    )
    if csv_format is None:
        return reader.parquet(input_dir)
    return reader.options(**csv_format.options).csv(input_dir)


def deduplicate_stream(
    stream: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Emit each distinct row once, in the first micro-batch containing it. Requires update mode.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task. Partial aggregation
    combines them before the shuffle: a row is new if its min and max batch timestamps are equal.

    If ``columns`` is given, only those are returned and the full row is compared by SHA-256 digest.
    This reduces the size of the shuffle and the state store, which has one entry per distinct row.
    """
    if columns:
        row_json = to_json(
            array(*(col(name).cast("string") for name in stream.columns))
        )
        stream = stream.select(*columns, unhex(sha2(row_json, 256)).alias("_digest"))
    grouped = stream.withColumn("_batch_time", current_timestamp()).groupBy(
        *stream.columns
    )
    distinct_df = grouped.agg(
        (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    )
    return distinct_df.filter("_is_new").drop("_digest", "_is_new")
