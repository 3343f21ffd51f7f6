"""Test helpers for comparing Spark results against DuckDB and writing small tables."""

import gzip
import math
from collections.abc import Callable, Iterable, Mapping
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from macadam.spec import TableSpec

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def connect(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``tables_dir``."""
    connection = duckdb.connect()
    for path in Path(tables_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
    return connection


def sql_rows(sql: str, tables_dir: str) -> list[tuple]:
    with connect(tables_dir) as connection:
        return connection.sql(sql).fetchall()


def _sort_key(row: tuple) -> tuple:
    """Build a sort key with non-float values first, so floating-point error cannot reorder rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.7e}" for value in row if isinstance(value, float)
    ]


def _values_equal(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual = actual.collect() if isinstance(actual, DataFrame) else actual
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(actual: DataFrame, sql: str, tables_dir: str) -> None:
    """Assert that column names, column types and rows match the result of a DuckDB query."""
    with connect(tables_dir) as connection:
        expected = connection.sql(sql)
        spark_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in expected.types
        ]
        expected_dtypes = list(zip(expected.columns, spark_types))
        assert actual.dtypes == expected_dtypes, f"{actual.dtypes} != {expected_dtypes}"
        assert_rows_equal(actual, expected.fetchall())


def write_table(tables_dir: Path, spec: TableSpec, rows: Iterable[Mapping]) -> None:
    """Write rows to ``<spec.name>.parquet``, filling missing columns with nulls."""
    table = pa.Table.from_pylist(list(rows), to_arrow_schema(spec.schema))
    pq.write_table(table, tables_dir / f"{spec.name}.parquet")


def write_lines(path: Path, lines: Iterable[bytes]) -> None:
    """Write newline-terminated lines, gzip-compressed if the path ends in ``.gz``."""
    content = b"".join(line + b"\n" for line in lines)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)


def create_dataframe(
    spark: SparkSession, schema: StructType, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame from rows, filling missing columns with nulls."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def get_parquet_file_mtimes(directory: Path) -> dict[str, int]:
    """Return the modification time of each Parquet file under ``directory``, keyed by relative path."""
    return {
        str(p.relative_to(directory)): p.stat().st_mtime_ns
        for p in directory.rglob("*.parquet")
    }


def count_input_records(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return its total input record count from Spark's stage metrics."""
    return count_input_records_for_job_group(spark, _run_in_job_group(spark, action))


def count_input_records_for_job_group(spark: SparkSession, group_id: str) -> int:
    return sum(stage.inputRecords() for stage in _get_job_group_stages(spark, group_id))


def count_shuffle_write_records(
    spark: SparkSession, action: Callable[[], object]
) -> int:
    """Run an action and return its total shuffle write record count."""
    stages = _get_job_group_stages(spark, _run_in_job_group(spark, action))
    return sum(stage.shuffleWriteRecords() for stage in stages)


def _run_in_job_group(spark: SparkSession, action: Callable[[], object]) -> str:
    sc, group_id = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return group_id


def _get_job_group_stages(spark: SparkSession, group_id: str) -> list:
    sc = spark.sparkContext
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(group_id))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return [status_store.lastStageAttempt(stage_id) for stage_id in stage_ids]


def get_final_physical_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue().rsplit("== Initial Plan ==", 1)[0]
