"""Mix sources to target weights by sampling on a hash of the document id.

Each source is repeated for as many full epochs as fit in its target. The remainder is filled by
sampling the documents whose hash is below a threshold. Thresholds come from histograms of word
counts per hash bucket, so documents are never sorted, and the mix for a smaller budget is a subset
of the mix for a larger one. Only DataFrame functions are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    map_from_arrays,
    regexp_count,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from macadam.llm.frames import join_annotations, get_unused_column_name, with_prefix_sum
from macadam.llm.steps import stored_by_spark
from macadam.operators.joins import join_on, lookup_join

_HASH_BITS = 60
_BITS_PER_LEVEL = 10
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan returned by ``plan_mix``.

    Attributes:
        sizes: Each document's ``doc_id``, ``source`` and ``size`` in words.
        quotas: One row per ``source`` and ``budget``, with ``source_size`` and ``target`` in words,
            the number of full ``epochs``, and the hash ``threshold`` below which a document is
            sampled one extra time.
    """

    sizes: DataFrame
    quotas: DataFrame
    budgets: tuple[float, ...]
    seed: int

    def report(self, budget: float = 1.0) -> DataFrame:
        """Return ``sizes`` with ``source_size``, ``target``, ``copies`` and words ``taken``."""
        quota = col("quota")
        copies = self._copies(col("quota"))
        return self._with_quota(self.sizes, budget, "quota").select(
            "doc_id",
            "size",
            quota["source_size"].alias("source_size"),
            quota["target"].alias("target"),
            (copies * col("size")).alias("taken"),
            copies.alias("copies"),
            "source",
        )

    def apply(self, docs: DataFrame, budget: float = 1.0) -> DataFrame:
        """Return one row per sampled copy of each document, numbered from 1 in ``epoch``."""
        quota_col = get_unused_column_name(docs, "quota")
        copies = self._copies(col(quota_col))
        sampled = self._with_quota(docs, budget, quota_col).filter(copies > 0)
        return sampled.withColumn("epoch", explode(sequence(lit(1), copies))).drop(
            quota_col
        )

    def _with_quota(self, docs: DataFrame, budget: float, quota_col: str) -> DataFrame:
        if budget not in self.budgets:
            raise ValueError(f"the mix was planned for the budgets {self.budgets}")
        quota = struct("source_size", "target", "epochs", "threshold").alias(quota_col)
        quotas = self.quotas.filter(col("budget") == budget).select("source", quota)
        return join_annotations(docs, {"source": col("source")}, quotas)

    def _copies(self, quota: Column) -> Column:
        return quota["epochs"] + (_hash_doc_id(self.seed) < quota["threshold"]).cast(
            "int"
        )


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to sources in code point order, nulls last."""
    sources = stored_by_spark(docs.select("source").distinct(), "sources")
    ranked = with_prefix_sum(sources.orderBy(asc_nulls_last("source")), lit(1), "rank")
    weight_index = (col("rank") % len(cycle)).cast("int")
    return ranked.select(
        "source", get(lit([float(w) for w in cycle]), weight_index).alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float] = (1.0,),
    max_epochs: float = 3.0,
    seed: int = 0,
) -> MixPlan:
    """Allocate each budget across sources according to ``weights`` (source, weight).

    A budget is a multiple of the total word count of ``docs``. Each target is capped at
    ``max_epochs`` times its source's word count, and the excess is redistributed to the other
    sources by weight. The sampled word count is within half a document of the target.

    Null is treated as a regular source. Sources with no positive weight or no words are not
    sampled, and multiple weights for one source are summed. Null or blank texts have size 0. Rows
    with the same source and id, including a null id, are sampled together. Empty input produces an
    empty mix.
    """
    budgets = tuple(dict.fromkeys(map(float, budgets)))
    if not budgets or min(budgets) < 0 or max_epochs <= 0:
        raise ValueError(
            "give at least one budget, none negative, and a positive max_epochs"
        )
    word_count = coalesce(regexp_count("text", lit(_WORD_PATTERN)), lit(0)).cast(
        "bigint"
    )
    sizes = stored_by_spark(
        docs.select("doc_id", "source", word_count.alias("size")), "sizes"
    )
    hashed = sizes.filter(col("size") > 0).select(
        "source", "size", _hash_doc_id(seed).alias("hash")
    )

    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = join_on(totals, weights, ["source"], "left", match_nulls=True)
    sources = sources.withColumn("weight", greatest("weight", lit(0.0)))
    sources = stored_by_spark(sources, "sources")

    max_words = col("source_size") * float(max_epochs)
    words_per_weight = [
        _solve_words_per_weight(sources, budget, max_words) for budget in budgets
    ]
    per_budget = explode(map_from_arrays(lit(list(budgets)), lit(words_per_weight)))
    targets = (
        sources.select("*", per_budget.alias("budget", "level"))
        .withColumn("target", least(col("level") * col("weight"), max_words))
        .withColumn(
            "epochs", coalesce(floor(try_divide("target", "source_size")), lit(0))
        )
        .withColumn("wanted", col("target") - col("epochs") * col("source_size"))
    )
    thresholds = _find_hash_thresholds(
        hashed, targets.select("source", "budget", "wanted")
    )
    quotas = join_on(
        targets, thresholds, ["source", "budget"], "left", match_nulls=True
    )
    quotas = quotas.select(
        "source", "budget", "source_size", "target", "epochs", "threshold"
    )
    return MixPlan(
        sizes, stored_by_spark(quotas.fillna({"threshold": 0}), "quotas"), budgets, seed
    )


def _hash_doc_id(seed: int) -> Column:
    return shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 64 - _HASH_BITS)


def _solve_words_per_weight(
    sources: DataFrame, budget: float, max_words: Column
) -> float:
    """Solve for the words per unit of weight at which the capped targets sum to the budget."""
    words_per_weight = 0.0
    while True:
        is_capped = (col("weight") > 0) & (
            col("weight") * words_per_weight >= max_words
        )
        remaining_words = F.sum("source_size") * budget - F.sum(
            when(is_capped, max_words).otherwise(0)
        )
        uncapped_weight = F.sum(when(~is_capped, col("weight")))
        next_estimate = sources.agg(
            try_divide(remaining_words, uncapped_weight)
        ).first()[0]
        if next_estimate is None or next_estimate <= words_per_weight:
            return words_per_weight
        words_per_weight = next_estimate


def _find_hash_thresholds(hashed: DataFrame, targets: DataFrame) -> DataFrame:
    """Find the hash threshold that samples about ``wanted`` words for each source and budget.

    Each pass finds the bucket where the cumulative word count reaches ``wanted``, and the next pass
    searches only that bucket. The boundary document is included if that brings the total closer to
    the target.
    """
    targets = targets.withColumn("prefix", lit(0).cast("bigint"))
    words = col("words")
    target_words = col("wanted")
    join_keys = ["source", "prefix"]
    preceding_words = (
        F.sum(words).over(Window.partitionBy("source", "budget").orderBy("bucket"))
        - words
    )
    threshold = (col("low") + (2 * target_words >= words).cast("int")).alias(
        "threshold"
    )
    has_single_hash = col("low") == col("high")

    thresholds = []
    for shift in reversed(range(0, _HASH_BITS, _BITS_PER_LEVEL)):
        bucket = shiftright("hash", shift)
        histogram = (
            hashed.groupBy("source", bucket.alias("bucket"))
            .agg(F.sum("size"), F.min("hash"), F.max("hash"))
            .toDF("source", "bucket", "words", "low", "high")
            .withColumn("prefix", shiftright("bucket", _BITS_PER_LEVEL))
        )
        candidate_buckets = join_on(histogram, targets, join_keys, match_nulls=True)
        candidate_buckets = candidate_buckets.withColumn(
            "wanted", target_words - preceding_words
        )
        boundaries = stored_by_spark(
            candidate_buckets.filter((target_words > 0) & (target_words <= words)),
            "boundaries",
        )
        thresholds.append(
            boundaries.filter(has_single_hash).select("source", "budget", threshold)
        )

        targets = boundaries.filter(~has_single_hash).select(
            "source", "budget", "wanted", col("bucket").alias("prefix")
        )
        if targets.isEmpty():
            break
        boundary_rows = hashed.withColumn("prefix", bucket)
        boundary_rows = lookup_join(
            boundary_rows,
            targets.select(*join_keys),
            join_keys,
            "left_semi",
            match_nulls=True,
        )
        hashed = stored_by_spark(boundary_rows.drop("prefix"), "boundary-rows")
    return reduce(DataFrame.unionByName, thresholds)
