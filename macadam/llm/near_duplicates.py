"""Near-duplicate document detection using a chosen-path set similarity join.

Based on Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join" (2018). Each tree
node samples random MinHash positions and routes every document to one child per sampled token. A
node samples ``1 / threshold`` positions on average, so two documents at the threshold are expected
to keep one common path, while the paths of dissimilar documents quickly diverge.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from macadam.llm.arrays import (
    GOLDEN_GAMMA,
    Multisets,
    mix64,
    concat_ranges,
    generate_seeds,
)
from macadam.llm.fingerprints import (
    find_cluster_representatives,
    deduplicate_shingle_sets,
    document_sort_key,
    fingerprint_units,
)
from macadam.llm.frames import join_annotations, document_key, get_unused_column_name
from macadam.llm.linking import SimilarityConfig, colliding
from macadam.llm.steps import self_contained, stored
from macadam.llm.words import compute_minhashes

NUM_MINHASHES = 128
# Counting node members requires a shuffle, so each pass descends this many levels before counting.
LEVELS_PER_PASS = 4
# Tree depth is roughly enough to separate a document from a whole corpus at this similarity to it.
_BACKGROUND_SIMILARITY = 0.25
_ROWS_PER_BATCH = 1024


def find_near_duplicate_clusters(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    recall: float = 0.999,
    leaf_size: int = 32,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    ``component_id`` is the smallest id in a connected component of similar documents, and that
    document is marked ``kept``. A pair at the threshold becomes a candidate with probability at
    least ``recall``. The probability rises with similarity and is 1 for identical sets. Every match
    is verified on the full shingle sets. Nodes with at most ``leaf_size`` documents, and all nodes
    at the last level, are compared exhaustively.

    A text shorter than a shingle counts as one shingle. Null or blank texts have no shingles, match
    nothing and are kept. Null ids sort last. Ties between different texts with the same id are
    broken by text hash. Empty input returns an empty DataFrame.
    """
    units = _with_leaders(docs, similarity, recall, leaf_size)
    return units.select(
        "doc_id",
        "n_shingles",
        col("leader.doc_id").alias("component_id"),
        (col("leader") == document_sort_key()).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    recall: float = 0.999,
    leaf_size: int = 32,
) -> DataFrame:
    """Keep one row, with all its columns, per cluster from ``find_near_duplicate_clusters``.

    If several rows share the retained id and text, a hash of the whole row breaks the tie. Null and
    blank texts are never considered duplicates, so all their rows are kept.
    """
    units = _with_leaders(docs, similarity, recall, leaf_size).filter(
        col("n_shingles") > 0
    )
    flag_col = get_unused_column_name(docs, "is_copy")
    is_duplicate = col(flag_col)
    key_counts = units.groupBy(
        *document_key(), (col("leader") != document_sort_key()).alias(flag_col)
    ).count()
    duplicates = stored(
        key_counts.filter(is_duplicate | (col("count") > 1)).drop("count"), "copies"
    )
    flagged_docs = join_annotations(docs, document_key(), duplicates)
    unique_docs = flagged_docs.filter(is_duplicate.isNull()).drop(flag_col)
    if duplicates.filter(~is_duplicate).isEmpty():
        return unique_docs
    return unique_docs.union(
        _deduplicate_by_document_key(flagged_docs.filter(~is_duplicate).drop(flag_col))
    )


def compute_num_trees(threshold: float, depth: int, recall: float) -> int:
    """Return the fewest trees of ``depth`` that achieve ``recall`` for pairs at the threshold."""
    if not 0 < recall < 1:
        raise ValueError("recall must lie between 0 and 1")
    n_matches = np.arange(NUM_MINHASHES + 1)
    binomial_coeffs = np.array([math.comb(NUM_MINHASHES, k) for k in n_matches], float)
    match_pmf = (
        binomial_coeffs
        * threshold**n_matches
        * (1 - threshold) ** (NUM_MINHASHES - n_matches)
    )
    extra_child_prob, min_children = math.modf(1 / threshold)
    miss_prob = np.zeros(NUM_MINHASHES + 1)
    for _ in range(depth):
        child_miss_prob = 1 - n_matches / NUM_MINHASHES * (1 - miss_prob)
        miss_prob = child_miss_prob**min_children * (
            1 - extra_child_prob + extra_child_prob * child_miss_prob
        )
    return next(
        n_trees for n_trees in count(1) if match_pmf @ miss_prob**n_trees <= 1 - recall
    )


@self_contained
def _with_leaders(
    docs: DataFrame, similarity: SimilarityConfig, recall: float, leaf_size: int
) -> DataFrame:
    units = fingerprint_units(docs, similarity, _compute_minhash_signatures)
    sets = deduplicate_shingle_sets(units)
    leaves = _build_lsh_forest_leaves(sets, similarity.threshold, recall, leaf_size)
    clustered = units.join(
        find_cluster_representatives(docs, sets, leaves, similarity), "digest", "left"
    )
    representative = coalesce("leader", document_sort_key()).alias("leader")
    return clustered.select(*document_key(), "n_shingles", representative)


def _deduplicate_by_document_key(docs: DataFrame) -> DataFrame:
    keys = [key.alias(name) for name, key in document_key().items()]
    rows = docs.select(*keys, struct("*").alias("row"))
    min_hash_row = min_by("row", xxhash64(to_json("row"))).alias("row")
    return rows.groupBy(*document_key()).agg(min_hash_row).select("row.*")


def _compute_minhash_signatures(sets: Multisets) -> np.ndarray:
    """Compute MinHash values truncated to 16 bits and packed four per int64."""
    return compute_minhashes(sets, NUM_MINHASHES).astype(np.uint16).view(np.int64)


def _build_lsh_forest_leaves(
    sets: DataFrame, threshold: float, recall: float, leaf_size: int
) -> DataFrame:
    """Build all trees together and return the members of every non-singleton leaf."""
    target_depth = math.log(max(sets.count(), 1), 1 / _BACKGROUND_SIMILARITY)
    n_passes = max(2, round(target_depth / LEVELS_PER_PASS))
    roots = generate_seeds(
        compute_num_trees(threshold, n_passes * LEVELS_PER_PASS, recall)
    ).view(np.int64)

    frontier = sets.withColumn("nodes", lit(roots.tolist()).cast("array<bigint>"))
    needs_split = col("crowd") > leaf_size
    leaves = []
    for remaining_passes in reversed(range(n_passes)):
        members = colliding(_expand_tree_nodes(frontier, 1 / threshold))
        if not remaining_passes or members.filter(needs_split).isEmpty():
            break
        leaves.append(members.filter(~needs_split))
        nodes = (
            members.filter(needs_split)
            .groupBy("item")
            .agg(collect_list("bucket").alias("nodes"))
        )
        frontier = sets.join(nodes, "item")
    return reduce(DataFrame.unionByName, leaves, members)


def _expand_tree_nodes(sets: DataFrame, fanout: float) -> DataFrame:
    """Return as ``bucket`` each node an item reaches ``LEVELS_PER_PASS`` levels below ``nodes``."""

    def expand_batch(rows: pa.RecordBatch) -> pa.RecordBatch:
        signatures = (
            rows["sketch"]
            .flatten()
            .to_numpy()
            .view(np.uint16)
            .reshape(-1, NUM_MINHASHES)
        )
        nodes = rows["nodes"].flatten().to_numpy().view(np.uint64)
        row_indices = np.repeat(
            np.arange(len(rows)), rows["nodes"].value_lengths().to_numpy()
        )
        for _ in range(LEVELS_PER_PASS):
            # A node's id is a hash of its path and also seeds its random choices.
            n_children = (fanout + (nodes >> 32) / 2**32).astype(np.int64)
            child_seeds = mix64(
                np.repeat(nodes, n_children)
                + concat_ranges(1, n_children).view(np.uint64) * GOLDEN_GAMMA
            )
            row_indices = np.repeat(row_indices, n_children)
            nodes = mix64(
                child_seeds
                + signatures[row_indices, (child_seeds % NUM_MINHASHES).view(np.int64)]
            )
        return (
            rows.select(["item", "size"])
            .take(row_indices)
            .append_column("bucket", nodes.view(np.int64))
        )

    def expand_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                yield expand_batch(batch.slice(start, _ROWS_PER_BATCH))

    rows = sets.select("item", "size", "sketch", "nodes")
    return rows.mapInArrow(expand_partition, "item bigint, size bigint, bucket bigint")
