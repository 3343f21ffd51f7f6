"""Command-line interface. Run ``python -m macadam.llm --help`` to list the corpus jobs."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from macadam.llm import queries

_TABLE_JOBS = {
    "filter-urls": queries.url_verdicts,
    "extract-text": queries.page_texts,
    "identify-languages": queries.predicted_languages,
    "score-toxicity": queries.toxicity_scores,
    "find-near-duplicates": queries.near_duplicate_documents,
    "cut-repeated-passages": queries.texts_without_repeats,
    "find-benchmark-text": queries.benchmark_overlap,
    "mix-sources": queries.source_mix,
    "find-best-matches": queries.best_matches,
}


def preference_examples(
    spark: SparkSession, turns_path: str, tokenizer_file: str | None
) -> DataFrame:
    """Build a prompt and two masked completions per conversation from a Parquet table of turns."""
    # Import lazily because only this job needs the optional tokenizer dependency.
    from macadam.llm.preferences import format_preferences

    return format_preferences(spark.read.parquet(turns_path), tokenizer_file)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="macadam.llm", description="Prepare training data."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (
        _TABLE_JOBS | {"format-preferences": preference_examples}
    ).items():
        command = subparsers.add_parser(name, help=job.__doc__.replace("%", "%%"))
        command.set_defaults(job=job)
        if job is preference_examples:
            command.add_argument(
                "turns_path", help="with conv_id, side, turn, role and text"
            )
            command.add_argument("--tokenizer-file", help="a tiktoken rank file")
        else:
            command.add_argument("tables_dir", help="a folder of <table>.parquet")
        command.add_argument(
            "output_dir", help="a new folder for the result, as Parquet"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    output_dir = options.pop("output_dir")
    spark = (
        SparkSession.builder.appName("macadam")
        .config("spark.ui.enabled", False)
        .getOrCreate()
    )
    job(spark, **options).write.parquet(output_dir)
