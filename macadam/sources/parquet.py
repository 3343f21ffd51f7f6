"""Read and write unversioned Parquet files and directories."""

from pyspark.sql import DataFrame, SparkSession

from macadam.spec import TableSpec


def read_table(spark: SparkSession, tables_dir: str, spec: TableSpec) -> DataFrame:
    """Read the file or directory ``<tables_dir>/<name>.parquet``."""
    return spark.read.schema(spec.schema).parquet(f"{tables_dir}/{spec.name}.parquet")


def store(rows: DataFrame, path: str) -> DataFrame:
    """Write a new, unpartitioned Parquet table and read it back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
