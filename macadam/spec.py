"""Table specifications: schemas, cleaning rules and storage layout."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from pyspark.sql.types import (
    BinaryType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TYPES = {
    "bigint": LongType(),
    "int": IntegerType(),
    "double": DoubleType(),
    "string": StringType(),
    "binary": BinaryType(),
    "date": DateType(),
    "timestamp_ntz": TimestampNTZType(),
}


def parse_schema(ddl: str) -> StructType:
    """Parse ``"name type, ..."`` into a schema of nullable columns, without a SparkSession."""
    pairs = (column.split() for column in ddl.split(","))
    return StructType(
        [StructField(name, _TYPES[type_name]) for name, type_name in pairs]
    )


def extend(schema: StructType, ddl: str) -> StructType:
    """Return ``schema`` with the columns in ``ddl`` appended."""
    return StructType([*schema, *parse_schema(ddl)])


class Bounds(NamedTuple):
    """The inclusive range of valid values for a column."""

    low: float
    high: float


@dataclass(frozen=True)
class TableSpec:
    """Table metadata used by the generic operators.

    Attributes:
        name: Table name, also the prefix of its raw files.
        schema: Schema of the raw files, in file column order.
        key: Key column that every valid row must have.
        decimal_comma: String columns that hold numbers with a decimal comma, such as ``48,85``.
        bounds: Valid range per column; out-of-range values become null in silver.
        partition_by: Partition column of the silver table.
        few_partitions: Whether the partition column has low cardinality. Each task can then write
            a reasonably sized file per partition, which avoids a shuffle before the write.
        cluster_by: Columns used to match rows in later updates. Files are range-clustered on them.
        silver_columns: Additional silver columns that are not in the raw schema.
    """

    name: str
    schema: StructType
    key: str | None = None
    decimal_comma: tuple[str, ...] = ()
    bounds: Mapping[str, Bounds] = field(default_factory=dict)
    partition_by: str | None = None
    few_partitions: bool = False
    cluster_by: tuple[str, ...] = ()
    silver_columns: StructType = field(default_factory=StructType)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def silver_schema(self) -> StructType:
        """The silver table schema, with decimal-comma columns typed as doubles."""
        return StructType(
            [
                StructField(f.name, DoubleType()) if f.name in self.decimal_comma else f
                for f in (*self.schema, *self.silver_columns)
            ]
        )

    def files_in(self, input_dir: str) -> str:
        """Return a glob for input paths that start with the table name and a hyphen or dot."""
        return f"{input_dir}/{self.name}{{-,.}}*"

    def path_in(self, layer_dir: str) -> str:
        """Return this table's path under a layer directory."""
        return f"{layer_dir}/{self.name}"

    def with_bounds(self, bounds: Mapping[str, Bounds]) -> TableSpec:
        """Return a copy with ``bounds`` merged in, ignoring columns that are not in this table."""
        overrides = {
            name: limits for name, limits in bounds.items() if name in self.columns
        }
        return replace(self, bounds={**self.bounds, **overrides})
