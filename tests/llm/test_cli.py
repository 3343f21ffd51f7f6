import pytest
from pyspark.errors import AnalysisException

from macadam.llm import cli, sql
from tests.llm.corpus import table
from tests.support import assert_matches_sql, assert_rows_equal


def test_help_lists_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert "find-near-duplicates" in capsys.readouterr().out


def test_job_writes_output_and_refuses_to_overwrite(spark, awkward_tables, tmp_path):
    output_dir = str(tmp_path / "verdicts")
    cli.main(["filter-urls", awkward_tables, output_dir])
    with pytest.raises(AnalysisException, match="already exists"):
        cli.main(["extract-text", awkward_tables, output_dir])
    assert_matches_sql(spark.read.parquet(output_dir), sql.URL_VERDICTS, awkward_tables)


def test_format_preferences_reads_turns_table(spark, tmp_path):
    # The chat turns are synthetic.
    rows = [(1, side, 0, "user", "Which side?") for side in ("chosen", "rejected")]
    rows += [(1, side, 1, "assistant", side) for side in ("chosen", "rejected")]
    turns_dir = str(tmp_path / "turns")
    output_dir = str(tmp_path / "examples")
    schema_ddl = "conv_id bigint, side string, turn bigint, role string, text string"
    table(spark, schema_ddl, rows).write.parquet(turns_dir)
    cli.main(["format-preferences", turns_dir, output_dir])
    examples = spark.read.parquet(output_dir).select("n_prompt_turns", "chosen")
    assert_rows_equal(examples, [(1, "<|im_start|>assistant\nchosen<|im_end|>\n")])
