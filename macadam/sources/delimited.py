"""Read and write well-formed CSV files with a header and an explicit schema.

For files of unknown quality, with mixed encodings or schema drift, see ``raw_files``.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from macadam.spec import TableSpec

# Spark's default write format would truncate timestamps to milliseconds.
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


@dataclass(frozen=True)
class CsvFormat:
    """A CSV dialect. Quotes inside a quoted field are escaped by doubling, as in RFC 4180.

    Attributes:
        separator: The field delimiter.
        encoding: ``UTF-8`` or ``ISO-8859-1``.
        multiline: Whether quoted fields may contain line breaks. Such files are not splittable, so
            each is read by a single task.
    """

    separator: str = ","
    encoding: str = "UTF-8"
    multiline: bool = False

    @property
    def options(self) -> dict[str, str | bool]:
        """Spark CSV reader and writer options that preserve values exactly."""
        return {
            "header": True,
            "enforceSchema": False,
            "sep": self.separator,
            "encoding": self.encoding,
            "multiLine": self.multiline,
            "escape": '"',
            # The default value would drop NUL characters in quoted fields.
            "charToEscapeQuoteEscaping": '"',
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }


CsvFormats = CsvFormat | Mapping[str, CsvFormat]
"""A single dialect for all input tables, or a mapping from table name to dialect."""


def read_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: StructType,
    csv_format: CsvFormat = CsvFormat(),
) -> DataFrame:
    """Read plain or compressed CSV files, directories or glob patterns into one DataFrame.

    Empty and unparseable fields become null and the row is kept. The job fails if a header does
    not match the schema's columns in order (case-insensitive), since positional mapping would
    silently load the wrong columns. Spark validates only the columns that a job reads.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    return spark.read.schema(schema).options(**csv_format.options).csv(paths)


def read_raw_table(
    spark: SparkSession,
    input_dir: str,
    spec: TableSpec,
    csv_format: CsvFormats = CsvFormat(),
) -> DataFrame:
    """Read the files or folders named after a table, such as ``caract-2024.csv``."""
    dialect = csv_format if isinstance(csv_format, CsvFormat) else csv_format[spec.name]
    try:
        return read_csv(spark, spec.files_in(input_dir), spec.schema, dialect)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise FileNotFoundError(
            f"{input_dir} holds no file named after {spec.name}"
        ) from error


def write_csv(
    df: DataFrame,
    path: str,
    csv_format: CsvFormat = CsvFormat(),
    compression: str = "none",
) -> None:
    """Write a directory of CSV files that round-trips through ``read_csv``."""
    writer = df.write.options(
        **csv_format.options, timestampNTZFormat=_TIMESTAMP_FORMAT
    )
    writer.csv(path, compression=compression)
