"""Run the corpus operators with production settings on a directory of ``<table>.parquet``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, coalesce, col, crc32, length, sha2, size

from macadam.llm.decontamination import find_contamination
from macadam.llm.extraction import extract_main_text
from macadam.llm.language import fit_language_filters
from macadam.llm.linking import SimilarityConfig
from macadam.llm.mixing import MixPlan, assign_cyclic_weights, plan_mix
from macadam.llm.near_duplicates import find_near_duplicate_clusters
from macadam.llm.passages import remove_repeated_passages
from macadam.llm.search import build_index
from macadam.llm.tables import BENCHMARK, DOCUMENTS, LABELS, PAGES
from macadam.llm.toxicity import ToxicityModel, train_toxicity_model
from macadam.llm.urls import apply_url_rules, build_site_rules
from macadam.sources.parquet import read_table

SOURCE_WEIGHTS = (1, 2, 3)
TOXICITY_THRESHOLD = 0.7
SITE_VERDICTS = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)


def in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` (as a string) modulo ``of`` equals ``fold``."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)


def build_default_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix with the same word count as ``docs``, cycling source weights through 1, 2, 3."""
    return plan_mix(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), budgets=[1.0], max_epochs=3
    )


def train_default_toxicity_model(
    spark: SparkSession, docs: DataFrame, tables_dir: str
) -> ToxicityModel:
    """Train a toxicity model on the labels of two thirds of ``docs``."""
    return train_toxicity_model(
        docs, read_table(spark, tables_dir, LABELS).filter(~in_fold(1, of=3))
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report how many words the default mix samples from each document."""
    return build_default_mix(read_table(spark, tables_dir, DOCUMENTS)).report()


def best_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top 10 BM25 matches, self-matches included, for documents whose id ends in 00."""
    docs = read_table(spark, tables_dir, DOCUMENTS)
    queries = docs.filter(col("doc_id") % 100 == 0).withColumnRenamed(
        "doc_id", "query_id"
    )
    return build_index(docs).search(queries, k=10)


def texts_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that already appear in an earlier document."""
    deduplicated = remove_repeated_passages(read_table(spark, tables_dir, DOCUMENTS))
    n_passages = size("removed").cast("bigint").alias("n_removed_passages")
    return deduplicated.select("doc_id", "text", n_passages, "n_removed_words")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching site rule, defaulting to allow."""
    verdicts = apply_url_rules(
        read_table(spark, tables_dir, PAGES), build_site_rules(SITE_VERDICTS)
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three quarters of the corpus."""
    docs = read_table(spark, tables_dir, DOCUMENTS)
    held_out = in_fold(2, of=4)
    predictions = fit_language_filters(docs.filter(~held_out)).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity >= 0.85 on three-word shingles."""
    docs = read_table(spark, tables_dir, DOCUMENTS)
    clusters = find_near_duplicate_clusters(
        docs, SimilarityConfig(shingle_words=3, threshold=0.85)
    )
    return clusters.withColumn(
        "kept", coalesce(col("doc_id") == col("component_id"), "kept")
    )


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report benchmark contamination per document, with a digest of the matched item ids."""
    docs, benchmark = (
        read_table(spark, tables_dir, spec) for spec in (DOCUMENTS, BENCHMARK)
    )
    return find_contamination(docs, benchmark, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("bigint").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(read_table(spark, tables_dir, PAGES))
    return pages.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and holdout flag."""
    docs = read_table(spark, tables_dir, DOCUMENTS)
    scored = train_default_toxicity_model(spark, docs, tables_dir).score(docs)
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", in_fold(1, of=3).alias("held_out"), "score", predicted
    )
