"""Read the lines and headers of plain or compressed text files, preserving their exact bytes.

A file too large for one writer may be stored as a ``file_name=<name>`` subdirectory of part files,
ordered by name. The two layouts cannot be mixed in one directory. Only files whose name matches
the regex ``name_pattern`` are opened.

UDFs are nested so that they are serialized by value and executors do not need this package.
"""

import io
from codecs import BOM_UTF8
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrow_udf,
    col,
    collect_list,
    concat,
    isnull,
    lit,
    min_by,
    octet_length,
    substring_index,
    when,
    xxhash64,
)

from macadam.functions.text import decode_uri
from macadam.operators.joins import lookup_join
from macadam.sources.scratch import checkpoint

# File extensions that Spark decompresses, mapped to the Arrow codec name where one exists.
_CODECS = {
    "gz": "gzip",
    "gzip": "gzip",
    "bz2": "bz2",
    "zst": "zstd",
    "zstd": "zstd",
    "lz4": "unsupported",
    "snappy": "unsupported",
    "deflate": "unsupported",
}


def read_headers(
    spark: SparkSession, input_dir: str, name_pattern: str = ""
) -> DataFrame:
    """Return each file's first line as ``header``, with ``has_bom`` flagging a byte order mark.

    Spark's text source cannot stop after one line, so executors open the listed files through
    Arrow. Falls back to a full scan if a file system or codec is supported only by Spark.
    """
    files_df = _filter_by_file_name(
        spark.read.format("binaryFile").load(input_dir), name_pattern
    )
    header = _read_first_line(col("uri"), col("part_bytes")).alias("opened")
    parts_df = checkpoint(
        files_df.select("file_name", "part", header).select("*", "opened.*")
    )
    if not parts_df.filter(isnull("first_line")).isEmpty():
        parts_df = _first_lines_by_scan(_scan_lines(spark, input_dir, name_pattern))
    return parts_df.groupBy("file_name").agg(
        min_by("first_line", "part").cast("string").alias("header"),
        min_by("is_marked", "part").alias("has_bom"),
        F.min("part").alias("first_part"),
        collect_list(when(col("is_marked"), col("part"))).alias("marked_parts"),
    )


def read_lines(
    spark: SparkSession, input_dir: str, name_pattern: str, headers: DataFrame
) -> DataFrame:
    """Return each raw ``line`` of the files in ``headers``, with its columns and ``is_header``.

    Reads in a single pass, splitting large uncompressed files across tasks. Restores the byte
    order mark (BOM) that Spark strips from the start of each part file.
    """
    lines_df = lookup_join(
        _scan_lines(spark, input_dir, name_pattern), headers, ["file_name"], "inner"
    )
    is_first_line = col("opens_part")
    part = col("part")
    line = col("value")
    had_bom = is_first_line & array_contains("marked_parts", part)
    return lines_df.select(
        *headers.columns,
        when(had_bom, concat(lit(BOM_UTF8.decode()), line))
        .otherwise(line)
        .alias("line"),
        (is_first_line & (part == col("first_part"))).alias("is_header"),
    )


def _filter_by_file_name(df: DataFrame, name_pattern: str) -> DataFrame:
    base_name = decode_uri("_metadata.file_name")
    columns = {
        "file_name": (
            col("file_name").cast("string") if "file_name" in df.columns else base_name
        ),
        "uri": col("_metadata.file_path"),
        "part": col("_metadata.file_name"),
        "part_bytes": col("_metadata.file_size"),
        "split_start": col("_metadata.file_block_start"),
    }
    return df.withColumns(columns).filter(col("file_name").rlike(name_pattern))


def _scan_lines(spark: SparkSession, input_dir: str, name_pattern: str) -> DataFrame:
    """Read lines as ``value``, flagging the first line of each part file with ``opens_part``.

    Spark provides no line numbers, so first lines are detected where a task's input switches to
    the first split of another part file. This sends only one integer per line to Python.
    """

    @arrow_udf("boolean")
    def flag_part_starts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        previous_id = np.zeros(1, np.int64)
        for batch in batches:
            part_ids = np.concatenate([previous_id, batch.to_numpy()])
            yield pa.array((part_ids[1:] != part_ids[:-1]) & (part_ids[1:] != 0))
            previous_id = part_ids[-1:]

    lines_df = _filter_by_file_name(
        spark.read.text(input_dir, lineSep="\n"), name_pattern
    )
    first_split_id = when(col("split_start") == 0, xxhash64("uri")).otherwise(0)
    return lines_df.withColumn("opens_part", flag_part_starts(first_split_id))


def _read_first_line(uri: Column, size: Column) -> Column:
    """Return a file's ``first_line`` and BOM flag ``is_marked``; null if Arrow cannot read it."""

    def read_header(uri: str, expected_size: int) -> tuple[bytes, bool] | None:
        try:
            fs, path = FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
            with fs.open_input_file(path) as file:
                if file.size() != expected_size:
                    return None
                stream = pa.input_stream(file, _CODECS.get(path.rpartition(".")[2]))
                line = io.BufferedReader(stream).readline().removesuffix(b"\n")
        except (OSError, ValueError, NotImplementedError):
            return None
        return line.removeprefix(BOM_UTF8), line.startswith(BOM_UTF8)

    @arrow_udf("first_line binary, is_marked boolean")
    def read_header_batch(uris: pa.Array, sizes: pa.Array) -> pa.Array:
        result_type = pa.struct({"first_line": pa.binary(), "is_marked": pa.bool_()})
        return pa.array(
            map(read_header, uris.to_pylist(), sizes.to_pylist()), result_type
        )

    return read_header_batch(uri, size)


def _first_lines_by_scan(lines_df: DataFrame) -> DataFrame:
    """Return each part file's first line and BOM flag from a full scan.

    The flag is inferred by comparing the file size with the total line length, so it is null for
    compressed files.
    """
    # Add one byte because the last line may have no trailing newline.
    extra_bytes = col("part_bytes") - F.sum(octet_length("value") + 1) + 1
    is_uncompressed = ~substring_index("part", ".", -1).isin(*_CODECS)
    return lines_df.groupBy("file_name", "part", "part_bytes").agg(
        F.max(when(col("opens_part"), col("value"))).alias("first_line"),
        when(is_uncompressed, extra_bytes >= len(BOM_UTF8)).alias("is_marked"),
    )
