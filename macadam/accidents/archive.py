"""Jobs over a multi-year archive: a directory of raw files named ``<table>-<year>-...``.

The files vary in encoding and column layout, and some contain malformed lines.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract

from macadam.accidents.severity import compute_fatality_rate
from macadam.accidents.tables import CARACT, CSV_FORMAT, SPECS, USAGERS
from macadam.operators.aggregates import union_with_label
from macadam.operators.cleaning import to_silver
from macadam.operators.file_audits import detect_file_encodings, find_header_mismatches
from macadam.operators.profiling import null_profile
from macadam.plans import bronze, gold, silver
from macadam.runtime import run_concurrently
from macadam.sources.delimited import write_csv
from macadam.sources.raw_files import RawFiles
from macadam.spec import TableSpec

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Archive:
    """Raw accident files in ``folder``. Set ``any_line_end`` to allow Windows line endings."""

    spark: SparkSession
    folder: str
    any_line_end: bool = False

    def audit_headers(self) -> DataFrame:
        """Report missing, extra and out-of-order header columns in each table's files."""
        headers = self._files(bronze.raw_file_pattern(*SPECS)).headers
        return find_header_mismatches(headers, bronze.expected_column_names(SPECS))

    def audit_encodings(self) -> DataFrame:
        """Detect the encoding of each file: ASCII, UTF-8, Latin-1 or mixed."""
        return detect_file_encodings(self._files().lines())

    def scan_checked(self, spec: TableSpec, rejected_dir: str) -> DataFrame:
        """Read a table's files that have a valid header into typed rows with a ``file_name``.

        Rejected files are listed with their headers in a single CSV file in ``rejected_dir``,
        which must be a new directory.
        """
        files = self._files(rf"\A{spec.name}-")
        rejected_df = files.refused_files(spec.schema)
        write_csv(
            rejected_df.repartition(1).sortWithinPartitions("file_name"), rejected_dir
        )
        if not rejected_df.isEmpty():
            log.warning(
                "some %s files have a wrong header; see %s", spec.name, rejected_dir
            )
        return files.read_checked(spec.schema).drop("malformed_line")

    def scan_years(self, spec: TableSpec) -> DataFrame:
        """Union all years of a table by column name, adding ``file_name`` and ``file_year``."""
        file_pattern = rf"\A{spec.name}-([0-9]{{4}})-"
        year = (
            regexp_extract("file_name", file_pattern, 1).cast("int").alias("file_year")
        )
        return (
            self._files(file_pattern)
            .read_by_name(spec.schema)
            .select("file_name", year, *spec.columns)
        )

    def load_bronze(self, output_dir: str) -> DataFrame:
        """Load the four bronze tables, quarantine bad lines and files, and report on every file."""
        return bronze.load_bronze(
            self._files(bronze.raw_file_pattern(*SPECS)), SPECS, output_dir
        )

    def load_silver(self, output_dir: str) -> DataFrame:
        """Overwrite the four tables in ``silver`` and return row and null counts per column.

        Columns are matched by name, so every file loads. Files with missing or unknown header
        columns are listed in ``header_report``.
        """
        files = self._files(bronze.raw_file_pattern(*SPECS))
        silver_dfs = self._store(files, SPECS, f"{output_dir}/silver")
        mismatches_df = find_header_mismatches(
            files.headers, bronze.expected_column_names(SPECS)
        )
        missing_or_extra_df = mismatches_df.filter(col("is_missing") | col("is_extra"))
        report_dir = f"{output_dir}/header_report"
        if not gold.publish_summary(
            missing_or_extra_df, ["file_name", "position"], report_dir
        ).isEmpty():
            log.warning(
                "some files have missing or unknown columns; see %s", report_dir
            )
        profiles = {spec.name: null_profile(df) for spec, df in zip(SPECS, silver_dfs)}
        return union_with_label(profiles, "table_name").withColumnRenamed(
            "n_nulls", "n_null"
        )

    def fatality_by_year(self, silver_dir: str) -> DataFrame:
        """Load accidents and people into silver; return the fatality rate by year and weather."""
        specs = [CARACT, USAGERS]
        silver_dfs = self._store(
            self._files(bronze.raw_file_pattern(*specs)), specs, silver_dir
        )
        return compute_fatality_rate(*silver_dfs, by=["an", "atm"])

    def _store(
        self, files: RawFiles, specs: Sequence[TableSpec], silver_dir: str
    ) -> list[DataFrame]:
        def write_table(spec: TableSpec) -> None:
            raw_df = files.matching(rf"\A{spec.name}-").read_by_name(spec.schema)
            silver_load.store(to_silver(raw_df.drop("file_name"), spec), spec)

        with silver.SilverLoad(self.spark, silver_dir) as silver_load:
            run_concurrently(self.spark, write_table, specs)
        return [silver.read_silver(self.spark, silver_dir, spec) for spec in specs]

    def _files(self, file_pattern: str = "") -> RawFiles:
        separator = CSV_FORMAT.separator
        return RawFiles.open(
            self.spark, self.folder, separator, file_pattern, self.any_line_end
        )
