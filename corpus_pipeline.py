"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage takes the previous stage's output and the directory containing the other tables. All but
the last preserve the ``documents`` schema. Stages that scan text in Python set a small Arrow batch
size unless the session already configures one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from macadam.llm.decontamination import drop_contaminated
from macadam.llm.linking import SimilarityConfig
from macadam.llm.near_duplicates import drop_near_duplicates
from macadam.llm.passages import remove_repeated_passages
from macadam.llm.queries import (
    TOXICITY_THRESHOLD,
    build_default_mix,
    train_default_toxicity_model,
)
from macadam.llm.steps import SMALL_BATCH_CONF, stored_by_spark
from macadam.llm.tables import BENCHMARK, DOCUMENTS
from macadam.sources.parquet import read_table

SIMILARITY = SimilarityConfig(shingle_words=5, threshold=0.8)


def _set_small_batch_defaults(spark: SparkSession) -> None:
    for key, value in SMALL_BATCH_CONF.items():
        spark.conf.set(key, spark.conf.get(key, value))


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents flagged as toxic by a model trained on ``labels``. No-op without labels."""
    _set_small_batch_defaults(spark)
    return train_default_toxicity_model(spark, docs, sf_dir).drop_toxic(
        docs, TOXICITY_THRESHOLD
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near duplicates, keeping the lowest id per cluster and all documents with no words."""
    return drop_near_duplicates(docs, SIMILARITY)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document, and drop documents emptied as a result."""
    cleaned_df = remove_repeated_passages(docs.select(*DOCUMENTS.columns), SIMILARITY)
    has_removed_words = col("n_removed_words") > 0
    n_chars = when(has_removed_words, length("text")).otherwise(col("n_chars"))
    filtered_df = cleaned_df.filter(~has_removed_words | (col("text") != ""))
    return filtered_df.withColumn("n_chars", n_chars).select(*DOCUMENTS.columns)


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap with ``benchmark``. Null or empty text never matches."""
    _set_small_batch_defaults(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, BENCHMARK))


def mixed_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample with the default mix, numbering each document's copies from 1 in ``epoch``."""
    return build_default_mix(docs).apply(docs)


STAGES = [
    ("toxicity", without_toxic_documents),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeated_passages),
    ("decontamination", without_benchmark_leaks),
    ("mixing", mixed_by_source),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, DOCUMENTS)
    for name, stage in STAGES:
        docs = stored_by_spark(stage(spark, docs, sf_dir), name)
    return docs
