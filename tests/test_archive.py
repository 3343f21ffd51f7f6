import csv

import pytest
from pyspark.sql.functions import col, count, spark_partition_id

from macadam import cli
from macadam.accidents.archive import Archive
from macadam.accidents.tables import CARACT, SPECS, USAGERS
from macadam.plans.silver import read_silver
from macadam.runtime import settings
from macadam.sources import raw_files
from tests.awkward_files import BOM, FILES, accident_row, unquoted_line, person_row
from tests.support import assert_rows_equal, count_input_records, write_lines


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    root = tmp_path_factory.mktemp("archive")
    for name, lines in FILES.items():
        write_lines(root / name, lines)
    return str(root)


SESSION_CONFIGS = {
    "whole_files": {},
    "many_splits": {"spark.sql.files.maxPartitionBytes": "100"},
    "not_adaptive": {"spark.sql.adaptive.enabled": "false"},
}


@pytest.fixture(params=SESSION_CONFIGS)
def archive(request, spark, folder):
    with settings(spark, SESSION_CONFIGS[request.param]):
        yield Archive(spark, folder)


def test_scan_checked_keeps_all_data_lines_and_reports_rejected_files(
    archive, tmp_path
):
    df = archive.scan_checked(USAGERS, str(tmp_path / "refused"))
    assert df.columns == ["file_name", *USAGERS.columns]
    first_file_rows = (
        [(1, "Zoé", 2)] * 2 + [(2, "a;b", None)] + [(None, "ID_USAGER", None)] * 2
    )
    second_file_rows = [
        (3, "p", None),
        (None, "p", None),
        (3, "long", 1),
        (4, "short", None),
    ]
    whitespace_rows = [(None, None, None)]
    assert_rows_equal(
        df.select("num_acc", "id_usager", "grav"),
        first_file_rows + second_file_rows + whitespace_rows,
    )

    (report_path,) = tmp_path.glob("refused/*.csv")
    assert list(csv.DictReader(report_path.read_text().splitlines())) == [
        {"file_name": "usagers-2020-0001.csv", "header": "grav;num_acc;grav"}
    ]


def test_scan_years_resolves_columns_by_name(archive):
    df = archive.scan_years(CARACT).select("file_year", "num_acc", "atm", "adr", "dep")
    assert_rows_equal(
        df,
        [
            (2019, 1, 1, "Allée ; angle", "01"),
            (2019, 2, 2, " padded ", "01"),
            (2020, 3, 5, "Félix", None),
            (2020, 4, 5, None, None),
            *[(2021, None, None, None, None)] * 3,
        ],
    )


def test_header_audit_reports_missing_extra_and_misplaced_columns(archive):
    mismatches_df = archive.audit_headers()
    assert_rows_equal(
        mismatches_df.filter(col("file_name").rlike("lieux|vehicules")).drop(
            "file_name"
        ),
        [
            (19, None, "env1", False, True),
            (1, "num_acc", "id_vehicule", False, False),
            (2, "id_vehicule", "num_acc", False, False),
            (11, "occutc", None, True, False),
        ],
    )
    assert mismatches_df.filter(col("file_name").rlike("usagers-2019|notes")).isEmpty()


def test_encoding_audit_matches_raw_bytes(archive):
    expected = [
        (
            name,
            len(lines),
            sum(not line.isascii() for line in lines),
            sum(line.decode(errors="ignore").encode() != line for line in lines),
            lines[0].startswith(BOM),
        )
        for name, lines in FILES.items()
    ]
    audit_rows = archive.audit_encodings().collect()
    assert_rows_equal([row[:-1] for row in audit_rows], expected)
    assert {
        row.file_name: row.encoding for row in audit_rows if row.encoding != "ascii"
    } == {
        "usagers-2019-0001.csv": "mixed",
        "caract-2019-0001.csv": "utf8",
        "caract-2020-0001.csv": "latin1",
        "notes 100%.txt": "mixed",
    }


def test_detects_bom_with_or_without_trailing_newline(spark, tmp_path):
    contents = {
        "a": BOM + b"x\ny",
        "b": b"x\ny",
        "c": BOM + b"\n",
        "d": b"x\n" + BOM + b"y\n",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    write_lines(tmp_path / "e.gz", [b"x"])
    write_lines(tmp_path / "f.gz", [BOM + b"x"])
    audit_df = Archive(spark, str(tmp_path)).audit_encodings()
    assert_rows_equal(
        audit_df.select("file_name", "has_bom", "n_non_ascii"),
        [("a", True, 1), ("b", False, 0), ("c", True, 1), ("d", False, 1)]
        + [("e.gz", False, 0), ("f.gz", True, 1)],
    )


def test_reads_gzip_files_and_crlf_line_endings(spark, tmp_path):
    for name, accident_id in (("caract-2019-1.csv", 1), ("caract-2020-1.csv.gz", 2)):
        lines = [
            BOM + unquoted_line(*CARACT.columns),
            unquoted_line(*accident_row(accident_id, 2019, 1)),
        ]
        write_lines(tmp_path / name, [line + b"\r" for line in lines])
    df = Archive(spark, str(tmp_path), any_line_end=True).scan_years(CARACT)
    assert_rows_equal(
        df.select("file_name", "num_acc", "long"),
        [("caract-2019-1.csv", 1, "2,35"), ("caract-2020-1.csv.gz", 2, "2,35")],
    )


def test_scan_does_not_open_files_with_non_matching_names(spark, tmp_path):
    write_lines(tmp_path / "caract-2019-a+b c.csv", [b"num_acc", b"1"])
    # Deliberately corrupt gzip file: the scan would fail if it opened it.
    (tmp_path / "lieux-2019-1.csv.gz").write_bytes(b"not gzip")
    df = Archive(spark, str(tmp_path)).scan_years(CARACT)
    assert_rows_equal(df.select("file_name", "num_acc"), [("caract-2019-a+b c.csv", 1)])


def test_reads_part_files_as_one_logical_file(spark, tmp_path):
    parts_dir = tmp_path / "archive" / "file_name=usagers-2019-1.csv"
    write_lines(
        parts_dir / "part-0",
        [unquoted_line(*USAGERS.columns), unquoted_line(*person_row(1))],
    )
    write_lines(
        parts_dir / "part-1",
        [unquoted_line(*USAGERS.columns), unquoted_line(*person_row(2))],
    )
    df = Archive(spark, str(parts_dir.parent)).scan_checked(
        USAGERS, str(tmp_path / "refused")
    )
    assert_rows_equal(df.select("num_acc"), [(1,), (None,), (2,)])


@pytest.mark.parametrize("n_parts, ending", [(1, ""), (8, ""), (8, ".gz")])
def test_preserves_bom_on_data_lines_regardless_of_part_boundaries(
    spark, tmp_path, n_parts, ending
):
    lines = [
        BOM + unquoted_line(*USAGERS.columns),
        *(BOM + unquoted_line(*person_row(n)) for n in range(39)),
    ]
    parts_dir = tmp_path / "archive" / "file_name=usagers-2019-1.csv"
    part_size = 40 // n_parts
    for part in range(n_parts):
        write_lines(
            parts_dir / f"part-{part}{ending}",
            lines[part * part_size : (part + 1) * part_size],
        )
    archive = Archive(spark, str(parts_dir.parent))
    assert_rows_equal(
        archive.audit_encodings().drop("file_name"), [(40, 40, 0, True, "utf8")]
    )
    assert_rows_equal(archive.audit_headers(), [])
    for df in (
        archive.scan_checked(USAGERS, str(tmp_path / "no")),
        archive.scan_years(USAGERS),
    ):
        assert_rows_equal(df.select("num_acc"), [(None,)] * 39)
    report_df = archive.load_bronze(str(tmp_path / "bronze"))
    assert_rows_equal(report_df.select("n_loaded", "n_malformed"), [(39, 39)])
    archive.fatality_by_year(str(tmp_path / "silver"))
    assert_rows_equal(read_silver(spark, str(tmp_path / "silver"), USAGERS), [])


def test_header_audit_avoids_full_scan_and_parsing_is_single_pass(spark, tmp_path):
    for file_index in range(3):
        lines = [
            unquoted_line(*USAGERS.columns),
            *[unquoted_line(*person_row(file_index))] * 10_000,
        ]
        write_lines(tmp_path / "archive" / f"usagers-2019-{file_index}.csv", lines)
    archive = Archive(spark, str(tmp_path / "archive"))
    assert count_input_records(spark, lambda: archive.audit_headers().collect()) < 30
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "100k"}):
        df = archive.scan_checked(USAGERS, str(tmp_path / "refused"))
        partition_counts_df = df.groupBy(spark_partition_id()).agg(count("num_acc"))
        assert 30_000 < count_input_records(spark, partition_counts_df.collect) < 30_100
        assert partition_counts_df.count() > 3


def test_viewfs_and_local_paths_return_same_rows(spark, folder):
    mount_key = "fs.viewfs.mounttable.archive.link./raw"
    spark.sparkContext._jsc.hadoopConfiguration().set(mount_key, f"file://{folder}")
    local = Archive(spark, folder)
    mounted = Archive(spark, "viewfs://archive/raw")
    assert_rows_equal(mounted.audit_encodings(), local.audit_encodings().collect())
    assert_rows_equal(mounted.scan_years(USAGERS), local.scan_years(USAGERS).collect())


def test_cli_loads_files_with_mixed_line_endings(spark, tmp_path):
    for file_index, suffix in enumerate([b"", b"\r"]):
        lines = [
            unquoted_line(*CARACT.columns),
            b"",
            unquoted_line(*accident_row(file_index, 2019, 1)),
        ]
        write_lines(
            tmp_path / "in" / f"caract-2019-{file_index}.csv",
            [line + suffix for line in lines],
        )
    write_lines(
        tmp_path / "in" / "lieux-2019-1.csv", [b"vma;gps;num_acc\r", b"901;M;1\r"]
    )
    source_dir = str(tmp_path / "in")
    output_dir = str(tmp_path / "out")

    cli.main(["--save", f"{output_dir}/report", "load-archive", source_dir, output_dir])
    report_df = spark.read.parquet(f"{output_dir}/report").select(
        "header_ok", "n_lines", "n_malformed"
    )
    assert_rows_equal(report_df, [(True, 1, 0), (True, 1, 0), (False, 1, 0)])

    cli.main(["--save", f"{output_dir}/nulls", "clean-archive", source_dir, output_dir])
    silver_df = read_silver(spark, f"{output_dir}/silver", CARACT)
    assert_rows_equal(silver_df.select("num_acc", "long"), [(0, 2.35), (1, 2.35)])
    null_counts_df = spark.read.parquet(f"{output_dir}/nulls").filter(
        "column_name IN ('vma', 'grav')"
    )
    assert_rows_equal(
        null_counts_df, [("lieux", "vma", 1, 1), ("usagers", "grav", 0, 0)]
    )
    mismatches_df = spark.read.parquet(f"{output_dir}/header_report/parquet")
    assert_rows_equal(
        mismatches_df.select("file_name").distinct(), [("lieux-2019-1.csv",)]
    )


@pytest.mark.parametrize(
    "names_in_filter", [1000, 0], ids=["few_refused", "many_refused"]
)
def test_bronze_load_quarantines_rejected_files_and_malformed_lines(
    spark, folder, tmp_path, monkeypatch, names_in_filter
):
    monkeypatch.setattr(raw_files, "_MAX_NAMES_IN_FILTER", names_in_filter)
    report_rows = Archive(spark, folder).load_bronze(str(tmp_path)).collect()
    assert_rows_equal(
        report_rows,
        [
            ("usagers-2019-0001.csv", "usagers", True, 5, 5, 3),
            ("usagers-2019-0002.csv", "usagers", True, 5, 5, 5),
            ("usagers-2020-0001.csv", "usagers", False, 2, 0, 0),
            ("usagers-2020-0002.csv", "usagers", True, 0, 0, 0),
            ("caract-2019-0001.csv", "caract", True, 2, 2, 0),
            ("caract-2020-0001.csv", "caract", False, 2, 0, 0),
            ("caract-2021-0001.csv", "caract", False, 2, 0, 0),
            ("caract-2021-0002.csv", "caract", False, 1, 0, 0),
            ("lieux-2019-0001.csv", "lieux", False, 1, 0, 0),
            ("vehicules-2019-0001.csv", "vehicules", False, 0, 0, 0),
        ],
    )
    for spec in SPECS:
        bronze_df = spark.read.parquet(str(tmp_path / "bronze" / spec.name))
        assert bronze_df.select(*spec.columns).schema == spec.schema

    quarantined_rows = spark.read.parquet(str(tmp_path / "quarantine")).collect()
    rejected_files = [row.file_name for row in report_rows if not row.header_ok]
    rejected_lines = [(name, line) for name in rejected_files for line in FILES[name]]
    malformed_lines = [
        ("usagers-2019-0001.csv", line) for line in FILES["usagers-2019-0001.csv"][4:]
    ]
    malformed_lines += [
        ("usagers-2019-0002.csv", line) for line in FILES["usagers-2019-0002.csv"][1:]
    ]
    for reason, expected in (
        ("wrong_header", rejected_lines),
        ("malformed_line", malformed_lines),
    ):
        actual = [
            (row.file_name, bytes(row.line))
            for row in quarantined_rows
            if row.reason == reason
        ]
        assert_rows_equal(actual, expected)


def test_fatality_by_year_deduplicates_rows_across_encodings(spark, folder, tmp_path):
    rates_df = Archive(spark, folder).fatality_by_year(str(tmp_path))
    assert all(name.endswith(".parquet") for name in rates_df.inputFiles())
    assert_rows_equal(
        rates_df, [(2019, 1, 1, 100.0), (2019, 2, 1, 0.0), (2020, 5, 5, 20.0)]
    )
