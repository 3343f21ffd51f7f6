"""Ingest a directory of raw files into typed bronze tables and quarantine invalid lines."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, create_map, isnotnull, lit, substring_index

from macadam.functions.numbers import indicator
from macadam.operators.aggregates import union_with_label, sum_by, union_all
from macadam.runtime import run_concurrently
from macadam.sources.parquet import store
from macadam.sources.raw_files import RawFiles
from macadam.spec import TableSpec


def raw_file_pattern(*specs: TableSpec) -> str:
    """Build a regex for the tables' raw files, where the table name precedes the first hyphen."""
    return rf"\A({'|'.join(re.escape(spec.name) for spec in specs)})(-|\z)"


def table_name() -> Column:
    return substring_index("file_name", "-", 1)


def expected_column_names(specs: Sequence[TableSpec]) -> Column:
    """Return the expected header columns for each ``file_name``."""
    headers = ((spec.name, [name.lower() for name in spec.columns]) for spec in specs)
    return create_map(*(lit(item) for entry in headers for item in entry))[table_name()]


def load_bronze(
    files: RawFiles, specs: Sequence[TableSpec], output_dir: str
) -> DataFrame:
    """Load each table's files and return a report with one row per file.

    Typed rows from files with a valid header are written to ``bronze/<table>``. Their malformed
    lines, and all lines from files with an invalid header, go to ``quarantine`` as raw bytes. Both
    outputs include ``file_name``, and the report is computed from them. A previous load is never
    overwritten, as its quarantine may still need repair: use a new ``output_dir`` for each load.
    """

    def load_table(spec: TableSpec) -> tuple[DataFrame, DataFrame]:
        table_files = files.matching(raw_file_pattern(spec))
        bronze_df = store(
            table_files.read_checked(spec.schema), f"{output_dir}/bronze/{spec.name}"
        )
        return bronze_df.select(
            "file_name", "malformed_line"
        ), table_files.refused_lines(spec.schema)

    loaded, bad_header_lines = map(
        union_all, zip(*run_concurrently(files.headers.sparkSession, load_table, specs))
    )
    malformed = loaded.filter(isnotnull("malformed_line")).toDF("file_name", "line")
    rejected = union_with_label(
        {"malformed_line": malformed, "wrong_header": bad_header_lines}, "reason"
    )
    quarantine = store(rejected.hint("rebalance"), f"{output_dir}/quarantine")
    return _build_load_report(
        files.matching(raw_file_pattern(*specs)), specs, loaded, quarantine
    )


def _build_load_report(
    files: RawFiles,
    specs: Sequence[TableSpec],
    loaded: DataFrame,
    quarantine: DataFrame,
) -> DataFrame:
    one = lit(1)
    is_record = ~col("is_header") & (files.text_of(col("line").cast("string")) != "")
    bad_header_records = quarantine.filter(
        (col("reason") == "wrong_header") & is_record
    )
    count_inputs = [
        loaded.withColumns(
            {"n": one, "n_malformed": indicator(isnotnull("malformed_line"))}
        ),
        bad_header_records.select("file_name", one.alias("n")),
    ]
    counts = sum_by(union_all(count_inputs), ["file_name"], "n", "n_malformed")
    file_stats = files.headers.join(counts, "file_name", "left").fillna(0)

    header_ok = col("names") == expected_column_names(specs)
    return file_stats.select(
        "file_name",
        table_name().alias("table_name"),
        header_ok.alias("header_ok"),
        col("n").alias("n_lines"),
        (col("n") * indicator(header_ok)).alias("n_loaded"),
        "n_malformed",
    )
