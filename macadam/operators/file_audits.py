"""Data quality checks for raw files, to run before any downstream processing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrays_zip,
    col,
    count,
    count_if,
    is_valid_utf8,
    posexplode,
    when,
)

from macadam.functions.text import has_non_ascii


def find_header_mismatches(headers: DataFrame, expected_names: Column) -> DataFrame:
    """Return one row per file and ``position`` where the header differs from ``expected_names``.

    ``headers`` comes from ``RawFiles.headers``. ``expected_names`` is an array of lowercase column
    names and may depend on ``file_name``. If neither ``is_missing`` nor ``is_extra`` is true, the
    columns are only out of order.
    """
    pairs = posexplode(arrays_zip("layout", "names")).alias("index", "pair")
    exploded_df = headers.withColumn("layout", expected_names).select("*", pairs)
    expected = col("pair.layout")
    actual = col("pair.names")
    return exploded_df.filter(~expected.eqNullSafe(actual)).select(
        "file_name",
        (col("index") + 1).alias("position"),
        expected.alias("expected"),
        actual.alias("found"),
        (expected.isNotNull() & ~array_contains("names", expected)).alias("is_missing"),
        (actual.isNotNull() & ~array_contains("layout", actual)).alias("is_extra"),
    )


def detect_file_encodings(lines: DataFrame) -> DataFrame:
    """Return each file's line counts and detected encoding: ascii, utf8, latin1 or mixed.

    ``lines`` comes from ``RawFiles.lines``.
    """
    file_stats = lines.groupBy("file_name").agg(
        count("*").alias("n_lines"),
        count_if(has_non_ascii("line")).alias("n_non_ascii"),
        count_if(~is_valid_utf8("line")).alias("n_invalid"),
        F.max("has_bom").alias("has_bom"),
    )

    n_non_ascii = col("n_non_ascii")
    n_invalid = col("n_invalid")
    encoding = (
        when(n_non_ascii == 0, "ascii")
        .when(n_invalid == 0, "utf8")
        .when(n_invalid == n_non_ascii, "latin1")
        .otherwise("mixed")
    )
    return file_stats.withColumn("encoding", encoding)
