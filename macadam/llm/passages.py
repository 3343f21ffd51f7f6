"""Remove passages that already appear in an earlier document.

Paragraphs are matched by MinHash banding, which also finds near duplicates. A passage pasted into
the middle of a longer paragraph does not make that paragraph similar to any other, so a second
step checks for exact matches of long word n-grams.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from macadam.llm.arrays import (
    Multisets,
    mix64,
    counts_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    generate_seeds,
)
from macadam.llm.fingerprints import (
    find_cluster_representatives,
    deduplicate_shingle_sets,
    document_sort_key,
    fingerprint_units,
    select_keyed_texts,
    map_unit_texts,
)
from macadam.llm.frames import (
    join_annotations,
    to_utf8_bytes,
    document_key,
    map_texts,
    iter_chunks,
    aggregate_for_skew_join,
)
from macadam.llm.linking import SimilarityConfig, colliding
from macadam.llm.steps import self_contained, stored, materialize_arrow_map
from macadam.llm.words import (
    WHITESPACE_TRANSLATION,
    NgramHasher,
    TokenizedTexts,
    compute_minhashes,
    split_words,
    without_spans,
)

MAX_MINHASHES = 64

_SPAN_COLUMNS = ["doc_id", "text_hash", "first_word", "n_words"]
_NGRAM_SCHEMA = (
    "doc_id bigint, text_hash bigint, first_word bigint, n_words bigint, phrase bigint"
)


def remove_repeated_passages(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    min_words: int = 50,
    recall: float = 0.999,
) -> DataFrame:
    """Return ``docs`` with repeated passages removed from ``text``.

    A paragraph (one line) counts as repeated if its near-duplicate cluster includes a paragraph
    from an earlier document. So does any run of ``min_words`` words found in an earlier document.
    Repeated text is removed only where it spans at least ``min_words`` consecutive words, which
    preserves headings and common phrases. Paragraphs at the threshold collide with probability at
    least ``recall``.

    Adds ``removed``, the removed spans as ``first_word`` (zero-based) and ``n_words`` in the
    original text, and ``n_removed_words``, their total length.

    Documents are ordered by id, nulls last, with ties broken by text hash. The first document to
    contain a passage keeps all its occurrences. Null and blank texts are unchanged, and a fully
    removed text becomes an empty string. Empty input returns an empty DataFrame.
    """
    if min_words < 1:
        raise ValueError("a passage needs a word")
    paragraphs = repeated_paragraphs(docs, similarity, recall)
    passages = _merge_spans(
        paragraphs.unionByName(repeated_windows(docs, min_words)), min_words
    )
    annotated_docs = join_annotations(
        docs, document_key(), stored(passages, "passages")
    )

    removed = col("removed")
    affected_text = when(removed.isNotNull(), col("text"))
    cleaned_text = map_texts(
        partial(without_spans, table=WHITESPACE_TRANSLATION),
        "string",
        affected_text,
        removed,
    )
    return annotated_docs.withColumns(
        {
            "text": coalesce(cleaned_text, "text"),
            "removed": coalesce(removed, array()),
            "n_removed_words": coalesce("n_removed_words", lit(0)),
        }
    )


def tune_bands(threshold: float, recall: float) -> tuple[int, int]:
    """Return the ``(bands, rows)`` with the most rows that achieves ``recall`` at the threshold."""
    if not 0 < recall < 1:
        raise ValueError("recall must lie between 0 and 1")

    def compute_num_bands(rows: int) -> int:
        miss_prob = 1 - threshold**rows
        return math.ceil(math.log(1 - recall, miss_prob)) if miss_prob else 1

    rows = 1
    while (rows + 1) * compute_num_bands(rows + 1) <= MAX_MINHASHES:
        rows += 1
    return compute_num_bands(rows), rows


@self_contained
def repeated_paragraphs(
    docs: DataFrame, similarity: SimilarityConfig, recall: float
) -> DataFrame:
    """Return the spans of paragraphs whose cluster first appears in an earlier document."""
    bands, rows = tune_bands(similarity.threshold, recall)

    def compute_band_keys(sets: Multisets) -> np.ndarray:
        values = compute_minhashes(sets, bands * rows) * generate_seeds(bands * rows)
        return mix64(values.reshape(-1, bands, rows).sum(axis=2))

    units = fingerprint_units(docs, similarity, compute_band_keys, by_line=True)
    sets = deduplicate_shingle_sets(units)
    # If one extra shingle would put a set below the threshold, it can only match exact duplicates.
    n_shingles = col("n_shingles")
    ratio = similarity.ratio
    eligible_sets = sets.filter(
        n_shingles * ratio.denominator >= (n_shingles + 1) * ratio.numerator
    )
    members = colliding(
        eligible_sets.select("item", "size", explode("sketch").alias("bucket"))
    )
    clustered = units.join(
        find_cluster_representatives(docs, sets, members, similarity), "digest"
    )
    return clustered.filter(col("leader") != document_sort_key()).select(*_SPAN_COLUMNS)


@self_contained
def repeated_windows(docs: DataFrame, size: int) -> DataFrame:
    """Return spans covering exactly the ``size``-word windows that appear in an earlier document.

    Identical windows have the same anchor (minimizer), and adjacent windows usually share one.
    Windows are therefore shuffled as merged spans, and individually only where spans with the same
    anchor differ.
    """
    schema = f"{_NGRAM_SCHEMA}, anchor bigint"
    spans = materialize_arrow_map(
        select_keyed_texts(docs),
        partial(_group_windows_by_anchor, size),
        schema,
        "stretches",
    )
    has_multiple_phrases = (F.min("phrase") != F.max("phrase")).alias("varies")
    anchors = aggregate_for_skew_join(
        spans, "anchor", count("*").alias("count"), has_multiple_phrases
    )
    candidates = spans.join(anchors.filter(col("count") > 1), "anchor")
    candidates = _flag_repeated_ngrams(stored(candidates, "shared"))

    def explode_windows(
        rows: pa.RecordBatch, words: TokenizedTexts, span_starts: np.ndarray
    ) -> pa.RecordBatch:
        counts = rows["n_words"].to_numpy() - size + 1
        row_indices = offsets_to_parent_indices(counts_to_offsets(counts))
        columns = {
            "doc_id": rows["doc_id"].take(row_indices),
            "text_hash": rows["text_hash"].take(row_indices),
            "first_word": concat_ranges(rows["first_word"].to_numpy(), counts),
            "n_words": np.full(len(row_indices), size),
            "phrase": NgramHasher(words.hashes)
            .at(concat_ranges(span_starts, counts), size)
            .view(np.int64),
        }
        return pa.record_batch(columns)

    unresolved = candidates.filter(col("varies") & ~col("is_late")).select(
        *_SPAN_COLUMNS
    )
    windows = _flag_repeated_ngrams(
        map_unit_texts(docs, unresolved, explode_windows, _NGRAM_SCHEMA)
    )
    return (
        candidates.filter("is_late")
        .select(*_SPAN_COLUMNS)
        .union(windows.filter("is_late").select(*_SPAN_COLUMNS))
    )


def _group_windows_by_anchor(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge consecutive windows with the same ``anchor`` into spans.

    The anchor is the window's minimum n-gram hash, where n is a third of the window size.
    """
    anchor_words = math.ceil(size / 3)
    for chunk in iter_chunks(batches):
        words = split_words(to_utf8_bytes(chunk["text"]), WHITESPACE_TRANSLATION)
        hasher = NgramHasher(words.hashes)
        rolling_min = hasher.windows(anchor_words)
        covered_words = anchor_words
        while step := min(covered_words - anchor_words + 1, size - covered_words):
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            covered_words = covered_words + step

        window_starts = concat_ranges(
            words.offsets[:-1], np.maximum(np.diff(words.offsets) - size + 1, 0)
        )
        anchors = rolling_min[window_starts]
        doc_indices = offsets_to_parent_indices(words.offsets)[window_starts]
        is_run_start = np.ones(len(window_starts), bool)
        is_run_start[1:] = (anchors[1:] != anchors[:-1]) | (
            doc_indices[1:] != doc_indices[:-1]
        )
        run_starts = np.flatnonzero(is_run_start)
        n_words = np.diff(run_starts, append=len(window_starts)) + size - 1
        columns = {
            "doc_id": chunk["doc_id"].take(doc_indices[run_starts]),
            "text_hash": chunk["text_hash"].take(doc_indices[run_starts]),
            "first_word": window_starts[run_starts]
            - words.offsets[doc_indices[run_starts]],
            "n_words": n_words,
            "phrase": hasher.at(window_starts[run_starts], n_words).view(np.int64),
            "anchor": anchors[run_starts].view(np.int64),
        }
        yield pa.record_batch(columns)


def _flag_repeated_ngrams(ngrams: DataFrame) -> DataFrame:
    """Add ``is_late`` to materialized rows: whether ``phrase`` appears in an earlier document."""
    earliest_docs = aggregate_for_skew_join(
        ngrams, "phrase", F.min(document_sort_key()).alias("leader")
    )
    return ngrams.join(earliest_docs, "phrase").withColumn(
        "is_late", col("leader") != document_sort_key()
    )


def _merge_spans(spans: DataFrame, min_words: int) -> DataFrame:
    """Merge overlapping or adjacent spans per document and collect those of at least ``min_words``.

    Spans from heavily duplicated rows are deduplicated before the shuffle, so the size of each
    group is bounded by the length of its text.
    """
    keys = list(document_key())
    end = col("first_word") + col("n_words")
    span_window = Window.partitionBy(*keys).orderBy("first_word", "n_words")
    prev_max_end = F.max(end).over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.groupBy(*keys)
        .agg(collect_set(struct("first_word", "n_words")).alias("spans"))
        .select(*keys, inline("spans"))
        .withColumn("after_gap", col("first_word") > prev_max_end)
        .withColumn("passage", count_if("after_gap").over(span_window))
        .groupBy(*keys, "passage")
        .agg(
            F.min("first_word").alias("first_word"),
            (F.max(end) - F.min("first_word")).alias("n_words"),
        )
        .filter(col("n_words") >= min_words)
        .groupBy(*keys)
        .agg(
            sort_array(collect_list(struct("first_word", "n_words"))).alias("removed"),
            F.sum("n_words").alias("n_removed_words"),
        )
    )
