"""Deduplication steps that run before and after candidate bucket generation.

A unit is a span of words: a whole text or a single line. It is identified by its document,
``first_word`` and ``n_words``, so texts are only shuffled when they need to be compared.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    collect_set,
    count,
    monotonically_increasing_id,
    struct,
)

from macadam.llm.arrays import (
    Multisets,
    to_list_array,
    counts_to_offsets,
    offsets_to_parent_indices,
)
from macadam.llm.frames import (
    to_utf8_bytes,
    document_key,
    iter_chunks,
    aggregate_for_skew_join,
)
from macadam.llm.linking import SimilarityConfig, cluster_candidates
from macadam.llm.steps import stored, materialize_arrow_map
from macadam.llm.words import (
    WHITESPACE_TRANSLATION,
    TokenizedTexts,
    compute_set_digests,
    shingle_sets,
    split_words,
)
from macadam.operators.joins import join_on, lookup_join

_UNITS_SCHEMA = """doc_id bigint, text_hash bigint, first_word bigint, n_words bigint, size bigint,
    n_shingles bigint, digest binary, sketch array<bigint>"""


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("bigint"), "text").withColumns(document_key())


def document_sort_key() -> Column:
    """Return a sort key that orders documents by id (nulls last), then by text hash."""
    return struct(col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")


def fingerprint_units(
    docs: DataFrame,
    similarity: SimilarityConfig,
    sketch_fn: Callable[[Multisets], np.ndarray],
    by_line: bool = False,
) -> DataFrame:
    """Materialize one row per unit with the 128-bit ``digest`` and ``sketch`` of its shingle set.

    ``sketch_fn`` must return one row of 64-bit integers per set.
    """

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            units_by_doc = [
                text.split(b"\n") if by_line else [text]
                for text in to_utf8_bytes(chunk["text"])
            ]
            doc_offsets = counts_to_offsets([len(units) for units in units_by_doc])
            doc_indices = offsets_to_parent_indices(doc_offsets)
            words = split_words(
                [unit for units in units_by_doc for unit in units],
                WHITESPACE_TRANSLATION,
            )
            shingles = shingle_sets(words, similarity.shingle_words)
            sketches = sketch_fn(shingles)
            digest_buffers = [None, pa.py_buffer(compute_set_digests(shingles))]
            columns = {
                "doc_id": chunk["doc_id"].take(doc_indices),
                "text_hash": chunk["text_hash"].take(doc_indices),
                "first_word": words.offsets[:-1]
                - words.offsets[doc_offsets[doc_indices]],
                "n_words": np.diff(words.offsets),
                "size": np.diff(words.origins) - 1,
                "n_shingles": np.diff(shingles.offsets),
                "digest": pa.Array.from_buffers(
                    pa.binary(16), len(doc_indices), digest_buffers
                ).cast(pa.binary()),
                "sketch": to_list_array(
                    sketches.ravel(),
                    np.arange(len(doc_indices) + 1) * sketches.shape[1],
                ),
            }
            yield pa.record_batch(columns)

    return materialize_arrow_map(
        select_keyed_texts(docs), fingerprint_batches, _UNITS_SCHEMA, "units"
    )


def deduplicate_shingle_sets(units: DataFrame) -> DataFrame:
    """Materialize one row with a unique ``item`` id per distinct non-empty shingle set.

    This ensures that exact duplicates are only searched once.
    """
    first_unit = F.min(
        struct(document_sort_key().alias("document"), "first_word", "n_words", "size")
    )
    sets_df = (
        units.filter(col("n_shingles") > 0)
        .groupBy("digest", "n_shingles")
        .agg(
            first_unit.alias("first"),
            count("*").alias("copies"),
            any_value("sketch").alias("sketch"),
        )
    )
    item_id = monotonically_increasing_id().alias("item")
    return stored(
        sets_df.select(item_id, "digest", "n_shingles", "copies", "sketch", "first.*"),
        "sets",
    )


def find_cluster_representatives(
    docs: DataFrame,
    sets_df: DataFrame,
    members_df: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Verify the candidate buckets in ``members_df`` and map each ``digest`` to a representative.

    The ``leader`` column holds the cluster's first ``document``. Singleton clusters are omitted.
    """
    candidates_df = sets_df.join(members_df.select("item").distinct(), "item")
    candidates_df = candidates_df.select("document.*", "first_word", "n_words", "item")
    texts_df = map_unit_texts(
        docs, candidates_df, _extract_item_texts, "item bigint, text binary"
    )
    components_df = cluster_candidates(
        members_df, stored(texts_df.dropDuplicates(["item"]), "texts"), similarity
    )
    clustered_df = (
        sets_df.join(components_df, "item", "left")
        .filter(col("component").isNotNull() | (col("copies") > 1))
        .select("digest", "document", coalesce("component", "item").alias("component"))
    )
    clustered_df = stored(clustered_df, "classed")
    representatives_df = aggregate_for_skew_join(
        clustered_df, "component", F.min("document").alias("leader")
    )
    return clustered_df.join(representatives_df, "component").select("digest", "leader")


def map_unit_texts(
    docs: DataFrame,
    units: DataFrame,
    batch_fn: Callable[[pa.RecordBatch, TokenizedTexts, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Join ``units`` back to their source texts, apply ``batch_fn`` and materialize the result.

    ``batch_fn`` receives a batch of ``units``, their tokenized documents, and each unit's starting
    offset into those tokens.
    """
    join_keys = list(document_key())
    units_by_doc_df = units.groupBy(*join_keys).agg(
        collect_set(struct("*")).alias("units")
    )
    units_by_doc_df = stored(units_by_doc_df, "wanted")
    matched_docs = lookup_join(
        select_keyed_texts(docs),
        units_by_doc_df.select(*join_keys),
        join_keys,
        "inner",
        match_nulls=True,
    )
    joined_df = join_on(matched_docs, units_by_doc_df, join_keys, match_nulls=True)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = split_words(to_utf8_bytes(chunk["text"]), WHITESPACE_TRANSLATION)
            unit_batch = pa.RecordBatch.from_struct_array(chunk["units"].flatten())
            doc_offsets = np.repeat(
                words.offsets[:-1], chunk["units"].value_lengths().to_numpy()
            )
            yield batch_fn(
                unit_batch, words, doc_offsets + unit_batch["first_word"].to_numpy()
            )

    return materialize_arrow_map(
        joined_df.select("text", "units"), process_batches, schema, "revisited"
    )


def _extract_item_texts(
    units: pa.RecordBatch, words: TokenizedTexts, firsts: np.ndarray
) -> pa.RecordBatch:
    texts = list(map(words.phrase, firsts.tolist(), units["n_words"].to_pylist()))
    return pa.record_batch({"item": units["item"], "text": texts})
