"""Read delimited files that may have mixed encodings, schema drift or malformed lines.

Spark's CSV reader requires the same encoding and column layout for all files, and one bad header
fails the whole job. This module reads lines and parses them with column expressions, so encodings
can vary by line and columns by file. Large uncompressed files are still split across tasks.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    get,
    isnull,
    lit,
    lower,
    rtrim,
    size,
    when,
)
from pyspark.sql.types import IntegralType, StructField, StructType

from macadam.functions import ColumnOrName
from macadam.functions.numbers import parse_integer
from macadam.functions.text import decode_line, empty_to_null, split_csv_fields
from macadam.operators.cleaning import add_pushdown_barrier
from macadam.sources.lines import read_headers, read_lines
from macadam.sources.scratch import checkpoint

_MAX_NAMES_IN_FILTER = 1000


@dataclass(frozen=True)
class RawFiles:
    """A collection of delimited files, each with a header line.

    Attributes:
        folder: The input directory.
        names: A regex that selects files by name.
        headers: One row per file, with its raw ``header`` line and lowercase column ``names``.
        separator: The field delimiter.
        any_line_end: Whether to strip trailing carriage returns, so that CRLF and LF files can be
            read together. Otherwise they remain part of the last field.
    """

    folder: str
    names: str
    headers: DataFrame
    separator: str
    any_line_end: bool

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        folder: str,
        separator: str,
        names: str = "",
        any_line_end: bool = False,
    ) -> RawFiles:
        """Eagerly read the file headers and checkpoint them for later reads."""
        files = cls(
            folder, names, read_headers(spark, folder, names), separator, any_line_end
        )
        column_names = split_csv_fields(lower(files.text_of("header")), separator)
        return replace(
            files, headers=checkpoint(files.headers.withColumn("names", column_names))
        )

    def matching(self, names: str) -> RawFiles:
        """Return the subset of files whose name matches the regex ``names``."""
        headers = self.headers.filter(col("file_name").rlike(names))
        return replace(self, names=names, headers=headers)

    def lines(self, headers: DataFrame | None = None) -> DataFrame:
        """Return the ``read_lines`` output for all files, or only for those in ``headers``."""
        headers = self.headers if headers is None else headers
        return read_lines(
            headers.sparkSession, self.folder, self.names, headers.drop("names")
        )

    def text_of(self, line: ColumnOrName) -> Column:
        """Decode a raw line, stripping trailing carriage returns if ``any_line_end`` is set."""
        text = decode_line(line)
        return rtrim(text, lit("\r")) if self.any_line_end else text

    def read_checked(self, schema: StructType) -> DataFrame:
        """Read files whose header matches ``schema``, returning ``file_name`` and typed columns.

        Missing and unparseable fields become null and extra fields are ignored. Malformed rows
        are kept, with their raw bytes in the last column, ``malformed_line``.
        """
        typed_df = self._records(self.headers.filter(header_matches(schema))).select(
            "file_name",
            *(
                _cast_field(lit(position), field)
                for position, field in enumerate(schema)
            ),
            col("cells").alias("_cells"),
            col("line").cast("binary").alias("malformed_line"),
        )
        is_malformed = size("_cells") != len(schema)
        for position, name in enumerate(schema.fieldNames()):
            is_malformed |= isnull(name) & (get("_cells", position) != "")
        malformed_line = when(is_malformed, col("malformed_line"))
        return typed_df.withColumn("malformed_line", malformed_line).drop("_cells")

    def refused_files(self, schema: StructType) -> DataFrame:
        """Return the ``file_name`` and decoded ``header`` of files ``read_checked`` rejects."""
        rejected_df = self.headers.filter(~header_matches(schema))
        return rejected_df.select("file_name", self.text_of("header").alias("header"))

    def refused_lines(self, schema: StructType) -> DataFrame:
        """Return every raw ``line``, with its ``file_name``, of files ``read_checked`` rejects.

        There are usually few enough rejected files for an IN filter, which prunes the other files.
        """
        rejected_df = self.headers.filter(~header_matches(schema))
        lines_df = self.lines(rejected_df).select(
            "file_name", col("line").cast("binary"), "is_header"
        )
        file_names = [
            row.file_name
            for row in rejected_df.select("file_name").take(_MAX_NAMES_IN_FILTER + 1)
        ]
        if len(file_names) <= _MAX_NAMES_IN_FILTER:
            return lines_df.filter(col("file_name").isin(file_names))
        return lines_df

    def read_by_name(self, schema: StructType) -> DataFrame:
        """Read all files regardless of column order, returning ``file_name`` and typed columns.

        Each column maps to the first header field with the same name, or is null if there is none.
        """
        positions = (
            array_position("names", field.name.lower()) - 1 for field in schema
        )
        headers = self.headers.withColumn(
            "places", array(*positions).cast("array<int>")
        )
        values = (
            _cast_field(get("places", index), field)
            for index, field in enumerate(schema)
        )
        return self._records(headers).select("file_name", *values)

    def _records(self, headers: DataFrame) -> DataFrame:
        """Split the non-empty data lines of the files in ``headers`` into a ``cells`` array.

        Any extra columns in ``headers`` are passed through.
        """
        decoded_df = self.lines(headers).withColumn("text", self.text_of("line"))
        decoded_df = add_pushdown_barrier(decoded_df, "text").filter(
            ~col("is_header") & (col("text") != "")
        )
        parsed_df = decoded_df.withColumn(
            "cells", split_csv_fields("text", self.separator)
        )
        return add_pushdown_barrier(parsed_df, "cells")


def header_matches(schema: StructType) -> Column:
    """Check whether a row of ``RawFiles.headers`` lists exactly the schema's columns, in order."""
    return col("names") == lit([name.lower() for name in schema.fieldNames()])


def _cast_field(position: Column, field: StructField) -> Column:
    raw_value = get("cells", position)
    if isinstance(field.dataType, IntegralType):
        return parse_integer(raw_value, field.dataType).alias(field.name)
    return empty_to_null(raw_value).try_cast(field.dataType).alias(field.name)
