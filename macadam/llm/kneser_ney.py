"""Likelihood ratio of two Kneser-Ney bigram models, trained on toxic and on ordinary text.

With discount ``D``, the per-class probability of word ``w`` given history ``h`` is::

    P(w | h) = max(count(h, w) - D, 0) / count(h) + backoff(h) * P(w)
    P(w)     = max(contexts(w) - D, 0) / bigrams  + backoff    * P(stem) * Shared(w | stem)
    P(stem)  = max(contexts(stem) - D, 0) / bigrams + backoff' * Shared(stem)

``contexts(w)`` is the continuation count: the number of distinct words that precede ``w``.
``Shared`` is that count pooled over both classes and normalised. Class-specific counts are used for
the bigrams, words and stems that differ significantly between the classes. All others contribute to
``backoff``, so a rare expression is scored by the pooled counts rather than by the class it
happened to occur in. A stem is the first six bytes of a word; it pools word forms that are too rare
to be significant individually.

Each level scales the probability from the level below, so the log-likelihood ratio is a sum of
weights, one per *feature*: a stem, a word, a history or a bigram.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    log,
    md5,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    unhex,
    when,
)

from macadam.llm.arrays import (
    HashSet,
    build_multisets,
    mix64,
    counts_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)
from macadam.llm.frames import (
    join_annotations,
    to_utf8_bytes,
    map_texts,
    iter_chunks,
    broadcast_model,
    get_unused_column_name,
    aggregate_for_skew_join,
)
from macadam.llm.steps import stored
from macadam.llm.words import ALPHANUMERIC_TRANSLATION, split_words

DISCOUNT = 0.75
# A difference is significant if it reaches both this rate ratio and this G statistic (p = 0.001).
MIN_RATE_RATIO = 4.0
MIN_EVIDENCE = 10.83
# Maximum number of weights to broadcast, at about 32 bytes each. The rest are joined to the texts.
BROADCAST_WEIGHTS = 1_000_000

_CLASSES = ("toxic", "ordinary")
# Per-class width of the bitmask that tracks the words preceding a bigram.
_CONTEXT_WINDOW_BITS = 32
_MIN_CONTEXT_WINDOWS = 4
# A word's 32-bit id is a hash of its stem, followed by this many bits of a hash of the whole word.
_WORD_FORM_BITS = 12
_STEM_BYTES = 6
# A feature packs two ids. These reserved ids, in the upper half, tag the non-bigram features.
_STEM, _WORD, _HISTORY = 1, 2, 3
# Weights are summed as integer multiples of this unit, so sums are exact and order-independent.
_FIXED_POINT_UNIT = 2.0**-30


@dataclass(frozen=True)
class LikelihoodRatio:
    """log P(text | toxic) - log P(text | ordinary), averaged per token including end-of-text.

    Attributes:
        base: The log ratio of a word with no weights. It is constant because ``Shared`` cancels.
        weights: Each ``feature`` with its fixed-point weight (``points``) and its frequency in the
            training texts (``uses``).
    """

    base: float
    weights: DataFrame
    broadcast_weights: int = BROADCAST_WEIGHTS

    def add_to(self, docs: DataFrame, output_col: str) -> DataFrame:
        """Add the log ratio of each full ``text``. It is independent of the broadcast limit."""
        n_weights, n_occurrences = self.weights.agg(F.count("*"), F.sum("uses")).first()
        if n_weights <= self.broadcast_weights:
            return docs.withColumn(output_col, self._ratio(self.weights, lit(0)))

        # This bounds the broadcast: fewer than n features can each exceed 1/n of all occurrences.
        is_common = col("uses") / n_occurrences * self.broadcast_weights > 1
        join_key = {"digest": unhex(md5("text"))}
        rare_points_col = get_unused_column_name(docs, f"_{output_col}_points")
        features_df = docs.select("text").withColumns(join_key)
        features_df = features_df.mapInArrow(
            _count_features, "digest binary, feature bigint, n bigint"
        )
        rare_points_df = (
            features_df.join(self.weights.filter(~is_common), "feature")
            .select("digest", "feature", (col("n") * col("points")).alias("points"))
            .distinct()
            .groupBy("digest")
            .agg(F.sum("points").alias(rare_points_col))
        )
        ratio = self._ratio(
            self.weights.filter(is_common), coalesce(rare_points_col, lit(0))
        )
        return (
            join_annotations(docs, join_key, stored(rare_points_df, "rare-points"))
            .withColumn(output_col, ratio)
            .drop(rare_points_col)
        )

    def _ratio(self, weights_df: DataFrame, rare_points: Column) -> Column:
        """Compute the log ratio by broadcasting ``weights_df``, which must be bounded in size.

        ``rare_points`` is each text's fixed-point sum of the weights that are not broadcast.
        """
        table = weights_df.toArrow().sort_by("feature")
        base = self.base
        lookup = HashSet(table["feature"].to_numpy()), table["points"].to_numpy()
        get_lookup = broadcast_model(weights_df.sparkSession, lookup)

        def score_batch(texts: pa.Array, rare_sums: pa.Array) -> pa.Array:
            (vocabulary, points), (features, offsets) = get_lookup(), _extract_features(
                texts
            )
            match_indices, weight_indices = vocabulary.locate(features.ravel())
            text_indices = (
                np.searchsorted(offsets * features.shape[1], match_indices, "right") - 1
            )
            sums = rare_sums.to_numpy().astype(np.int64)
            np.add.at(sums, text_indices, points[weight_indices])
            return pa.array(base + sums * _FIXED_POINT_UNIT / np.diff(offsets))

        return map_texts(score_batch, "double", col("text"), rare_points)


def fit_likelihood_ratio(
    examples: DataFrame, broadcast_weights: int = BROADCAST_WEIGHTS
) -> LikelihoodRatio | None:
    """Fit on all ``examples`` (``toxic``, ``text``). Return None if either class is missing."""
    counts_df = _count_ngrams(examples.select("toxic", "text"))
    sum_exprs = [
        F.sum(name).alias(name)
        for name in counts_df.columns
        if name.endswith(("count", "texts"))
    ]
    totals = counts_df.agg(*sum_exprs).first().asDict()
    if not all(totals.values()):
        return None

    words_df = (
        counts_df.groupBy("word")
        .agg(*sum_exprs)
        .withColumn("stem", shiftright("word", _WORD_FORM_BITS))
    )
    words_df = stored(
        words_df.withColumn("is_clear", _contexts_differ(totals)), "words"
    )
    stems_df = stored(
        _aggregate_by_stem(words_df).filter(_contexts_differ(totals)), "stems"
    )
    bigrams_df = counts_df.filter(col("bigram").isNotNull() & _counts_differ(totals))

    def discounted_prob(label: str) -> Column:
        return _apply_discount(f"{label}_contexts") / totals[f"{label}_contexts"]

    def compute_backoff_weights(significant_df: DataFrame) -> dict[str, float]:
        masses = significant_df.agg(
            *(F.sum(discounted_prob(label)) for label in _CLASSES)
        ).first()
        return {label: 1 - (mass or 0) for label, mass in zip(_CLASSES, masses)}

    stem_backoff = compute_backoff_weights(stems_df)
    word_backoff = compute_backoff_weights(words_df.filter("is_clear"))
    shared_prob = col("contexts") / totals["contexts"]

    def backoff_prob(label: str) -> Column:
        return (
            word_backoff[label]
            * stem_backoff[label]
            * shared_prob
            * coalesce(f"{label}_lift", lit(1))
        )

    stems_df = stems_df.withColumns(
        _build_class_columns(
            "lift",
            lambda label: 1
            + discounted_prob(label) / stem_backoff[label] / shared_prob,
        )
    )
    words_df = words_df.join(
        stems_df.select("stem", *_get_class_column_names("lift")), "stem", "left"
    ).withColumns(
        _build_class_columns(
            "unigram",
            lambda label: discounted_prob(label) * col("is_clear").cast("int")
            + backoff_prob(label),
        )
    )
    words_df = words_df.withColumns(
        _build_class_columns(
            "lift", lambda label: col(f"{label}_unigram") / backoff_prob(label)
        )
    )
    histories_df, bigrams_df = _build_bigram_level(bigrams_df, words_df)

    weights = [
        _select_weights(stems_df, col("stem") + (_STEM << 32)),
        _select_weights(words_df.filter("is_clear"), col("word") + (_WORD << 32)),
        _select_weights(histories_df, col("history") + (_HISTORY << 32)),
        _select_weights(bigrams_df, col("bigram")),
    ]
    weights = stored(reduce(DataFrame.union, weights), "weights")
    toxic_backoff, ordinary_backoff = (
        word_backoff[label] * stem_backoff[label] for label in _CLASSES
    )
    return LikelihoodRatio(
        math.log(toxic_backoff / ordinary_backoff), weights, broadcast_weights
    )


def _build_bigram_level(
    bigrams_df: DataFrame, words_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return (histories, bigrams) for the significant bigrams, with lifts over the level below."""
    history_counts = (
        greatest(f"{label}_count", lit(1)).alias(f"{label}_seen") for label in _CLASSES
    )
    discounted_probs = _build_class_columns(
        "own", lambda label: _apply_discount(f"{label}_count") / col(f"{label}_seen")
    )
    bigrams_df = bigrams_df.withColumn("history", shiftrightunsigned("bigram", 32))
    bigrams_df = bigrams_df.join(
        words_df.select(col("word").alias("history"), *history_counts), "history"
    )
    bigrams_df = stored(bigrams_df.withColumns(discounted_probs), "pairs")
    histories_df = aggregate_for_skew_join(
        bigrams_df,
        "history",
        *((1 - F.sum(f"{label}_own")).alias(f"{label}_lift") for label in _CLASSES),
        *(F.max(f"{label}_seen").alias(f"{label}_count") for label in _CLASSES),
    )

    def compute_lift(label: str) -> Column:
        return 1 + col(f"{label}_own") / (
            col(f"{label}_lift") * col(f"{label}_unigram")
        )

    bigrams_df = bigrams_df.join(
        histories_df.select("history", *_get_class_column_names("lift")), "history"
    )
    bigrams_df = bigrams_df.join(
        words_df.select("word", *_get_class_column_names("unigram")), "word"
    )
    return histories_df, bigrams_df.withColumns(
        _build_class_columns("lift", compute_lift)
    )


def _select_weights(level_df: DataFrame, feature: Column) -> DataFrame:
    points = F.round(
        log(col("toxic_lift") / col("ordinary_lift")) / _FIXED_POINT_UNIT
    ).cast("bigint")
    frequency = col("toxic_count") + col("ordinary_count")
    return level_df.select(
        feature.alias("feature"), points.alias("points"), frequency.alias("uses")
    )


def _get_class_column_names(metric: str) -> list[str]:
    return [f"{label}_{metric}" for label in _CLASSES]


def _build_class_columns(
    metric: str, expr_fn: Callable[[str], Column]
) -> dict[str, Column]:
    return dict(zip(_get_class_column_names(metric), map(expr_fn, _CLASSES)))


def _apply_discount(count_col: str) -> Column:
    return greatest(col(count_col) - DISCOUNT, lit(0.0))


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return 32-bit word ids, with 0 marking text boundaries, and each text's bigram offset."""
    words = split_words(to_utf8_bytes(texts), ALPHANUMERIC_TRANSLATION)
    n_words = np.diff(words.offsets)
    offsets = counts_to_offsets(n_words + 1)
    tokens = np.zeros(offsets[-1] + 1, np.int64)
    stem_hashes = np.maximum(
        mix64(words.prefixes(_STEM_BYTES)) >> (32 + _WORD_FORM_BITS), 1
    )
    word_hashes = words.hashes >> (64 - _WORD_FORM_BITS)
    tokens[concat_ranges(offsets[:-1] + 1, n_words)] = (
        stem_hashes << _WORD_FORM_BITS
    ) | word_hashes
    return tokens, offsets


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return one (stem, word, history, bigram) row per bigram, and each text's row offset."""
    tokens, offsets = _tokenize(texts)
    history, word = tokens[:-1], tokens[1:]
    id_pairs = (
        (_STEM, word >> _WORD_FORM_BITS),
        (_WORD, word),
        (_HISTORY, history),
        (history, word),
    )
    return np.stack([high << 32 | low for high, low in id_pairs], axis=1), offsets


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        features, offsets = _extract_features(chunk["text"])
        multisets = build_multisets(features.ravel(), offsets * features.shape[1])
        digests = chunk["digest"].take(offsets_to_parent_indices(multisets.offsets))
        yield pa.record_batch(
            {"digest": digests, "feature": multisets.values, "n": multisets.counts}
        )


def _count_ngrams(examples: DataFrame) -> DataFrame:
    """Materialize bigram counts grouped by their last ``word``.

    A ``bigram`` that occurs in enough distinct context windows gets its own row.
    """

    def extract_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            tokens, offsets = _tokenize(chunk["text"])
            toxic = np.repeat(chunk["toxic"].to_numpy(), np.diff(offsets))
            prev_tokens = np.where(tokens == 0, 0, np.roll(tokens, 1))[:-1]
            context_bit = 1 << (
                prev_tokens % _CONTEXT_WINDOW_BITS + toxic * _CONTEXT_WINDOW_BITS
            )
            bigram = tokens[:-1] << 32 | tokens[1:]
            yield pa.record_batch(
                {"bigram": bigram, "toxic": toxic, "setting": context_bit}
            )

    bigrams_df = (
        examples.mapInArrow(extract_bigrams, "bigram bigint, toxic int, setting bigint")
        .groupBy("bigram")
        .agg(
            F.sum("toxic").alias("toxic"),
            F.sum(1 - col("toxic")).alias("ordinary"),
            bit_or("setting").alias("settings"),
        )
    )
    has_enough_contexts = bit_count("settings") >= _MIN_CONTEXT_WINDOWS
    counts_df = bigrams_df.groupBy(
        col("bigram").bitwiseAND(0xFFFFFFFF).alias("word"),
        *(
            when(has_enough_contexts, col(name)).alias(name)
            for name in ("bigram", "settings")
        ),
    ).agg(
        *(F.sum(label).alias(f"{label}_count") for label in _CLASSES),
        *(count_if(col(label) > 0).alias(f"{label}_contexts") for label in _CLASSES),
        F.count("*").alias("contexts"),
    )
    return stored(counts_df, "counts")


def _aggregate_by_stem(words_df: DataFrame) -> DataFrame:
    """Sum word counts by ``stem``, excluding significant words from per-class context counts."""
    is_insignificant = (~col("is_clear")).cast("int")
    return words_df.groupBy("stem").agg(
        *(
            F.sum(is_insignificant * col(name)).alias(name)
            for name in _get_class_column_names("contexts")
        ),
        *(
            F.sum(name).alias(name)
            for name in ("contexts", *_get_class_column_names("count"))
        ),
    )


def _has_significantly_higher_rate(
    count_a: Column, count_b: Column, total_a: int, total_b: int
) -> Column:
    """Check whether class A's rate significantly exceeds class B's, by rate ratio and G-test."""
    share_a = total_a / (total_a + total_b)

    def g_test_term(count: Column, expected_share: float) -> Column:
        return when(
            count > 0, count * log(count / (count_a + count_b) / expected_share)
        ).otherwise(0)

    meets_rate_ratio = count_a * (1 - share_a) >= MIN_RATE_RATIO * count_b * share_a
    return meets_rate_ratio & (
        2 * (g_test_term(count_a, share_a) + g_test_term(count_b, 1 - share_a))
        >= MIN_EVIDENCE
    )


def _contexts_differ(totals: dict[str, int]) -> Column:
    toxic, ordinary = map(col, _get_class_column_names("contexts"))
    class_totals = [totals[name] for name in _get_class_column_names("contexts")]
    return _has_significantly_higher_rate(
        toxic, ordinary, *class_totals
    ) | _has_significantly_higher_rate(ordinary, toxic, *reversed(class_totals))


def _counts_differ(totals: dict[str, int]) -> Column:
    """Check whether a bigram's rate differs significantly between the classes.

    Duplicate sentences are not independent evidence, so the class with the higher rate counts only
    distinct context windows.
    """
    toxic, ordinary = map(col, _get_class_column_names("count"))
    class_totals = [totals[name] for name in _get_class_column_names("count")]

    def effective_count(count: Column, context_mask: Column) -> Column:
        return when(
            bit_count(context_mask) < _CONTEXT_WINDOW_BITS, bit_count(context_mask)
        ).otherwise(count)

    effective_toxic = effective_count(
        toxic, shiftrightunsigned("settings", _CONTEXT_WINDOW_BITS)
    )
    effective_ordinary = effective_count(
        ordinary, shiftleft("settings", _CONTEXT_WINDOW_BITS)
    )
    return _has_significantly_higher_rate(
        effective_toxic, ordinary, *class_totals
    ) | _has_significantly_higher_rate(
        effective_ordinary, toxic, *reversed(class_totals)
    )
