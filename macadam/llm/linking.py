"""Exact Jaccard comparison of texts that share a bucket, without materializing candidate pairs.

``members`` tables have one row per ``bucket`` and ``item``, with the item's ``size`` in bytes.
Within a comparison ``group``, probe rows (``is_guest``) are compared with build rows (the rest).
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    inline,
    lit,
    max_by,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from macadam.llm.arrays import to_list_array, locate, counts_to_offsets
from macadam.llm.components import connected_components
from macadam.llm.frames import (
    to_utf8_bytes,
    map_texts,
    iter_chunks,
    aggregate_for_skew_join,
)
from macadam.llm.steps import stored, materialize_arrow_map
from macadam.llm.words import WHITESPACE_TRANSLATION, shingle_sets, split_words

# Approximate text size of each side of a tile. Every row counts as at least _ROW_BYTES.
TILE_BYTES = 512 * 1024
_ROW_BYTES = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle length in words and the minimum Jaccard similarity for two texts to match.

    Words are split on ASCII whitespace and A-Z is lowercased. Shingles are compared by 64-bit hash.
    """

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.shingle_words < 1 or not 0.5 <= self.threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must lie in [0.5, 1]"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that rounding does not exclude pairs exactly at it."""
        return Fraction(self.threshold).limit_denominator(1_000_000)


def colliding(members: DataFrame) -> DataFrame:
    """Drop singleton buckets and add each remaining bucket's member count as ``crowd``."""
    bucket_sizes = aggregate_for_skew_join(
        members, "bucket", count("*").alias("crowd")
    ).filter(col("crowd") > 1)
    return stored(members.join(bucket_sizes, "bucket"), "colliding")


def cluster_candidates(
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Assign each matched ``item`` a ``component`` containing all similar items in its buckets.

    ``members`` is the output of ``colliding``, and ``texts`` maps each ``item`` to its ``text``.

    The first pass compares every member with its bucket's hub, which resolves a near-duplicate
    cluster of any size in linear time. Buckets that still span several components are then
    compared exhaustively, skipping pairs within their largest component and pairs that cannot
    match because a text has too many shingles found in no other text.
    """
    edges = _find_similar_pairs(_group_by_hub(members), texts, similarity, tile_bytes)
    components = connected_components(edges)
    assignments = stored(_group_across_components(members, components), "strays")
    if assignments.isEmpty():
        return components
    extra_edges = _find_similar_pairs(
        _with_size_bounds(assignments, texts, similarity), texts, similarity, tile_bytes
    )
    return connected_components(components.toDF("a", "b").unionByName(extra_edges))


def _group_by_hub(members: DataFrame) -> DataFrame:
    """Group each member with its bucket's hub, the member with the most collisions overall.

    The buckets of a duplicate cluster usually share a hub, so each item is compared about once.
    """
    with_collisions = members.withColumn(
        "collisions", F.sum("crowd").over(Window.partitionBy("item"))
    )
    hub = max_by("item", struct("collisions", "item")).alias("group")
    assignments = members.join(
        aggregate_for_skew_join(with_collisions, "bucket", hub), "bucket"
    )
    item = col("item")
    columns = {"component": item, "is_guest": item == col("group"), "level": lit(0)}
    return assignments.select("group", "item", "size").distinct().withColumns(columns)


def _group_across_components(members: DataFrame, components: DataFrame) -> DataFrame:
    """Group items outside a bucket's largest component with that component and with each other.

    A component forms one group across all buckets where it is largest, so its texts are shuffled
    only once.
    """
    labelled = members.filter(col("crowd") > 2).join(components, "item", "left")
    labelled = labelled.withColumn("component", coalesce("component", "item"))
    largest_components = aggregate_for_skew_join(
        labelled.groupBy("bucket", "component").count(),
        "bucket",
        max_by("component", struct("count", "component")).alias("core"),
        count("*").alias("parts"),
    )
    is_outside_largest = col("component") != col("core")
    unresolved = (
        labelled.join(largest_components.filter(col("parts") > 1), "bucket")
        .groupBy("item", "size", "component", "core")
        .agg(
            collect_list(
                when(is_outside_largest & (col("parts") > 2), col("bucket"))
            ).alias("met")
        )
    )

    def make_assignment(group: Column, is_probe: Column) -> Column:
        return struct(group.alias("group"), is_probe.alias("is_guest"))

    def assign_both_sides(bucket: Column) -> Column:
        return array(
            make_assignment(bucket, lit(True)), make_assignment(bucket, lit(False))
        )

    self_join_assignments = flatten(transform("met", assign_both_sides))
    assignments = array_append(
        self_join_assignments, make_assignment(col("core"), is_outside_largest)
    )
    return unresolved.select("item", "size", "component", inline(assignments))


def _with_size_bounds(
    assignments: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Add ``level``: a build row's shingle count, or the maximum count for a probe row's match.

    A shingle that occurs in only one candidate is in no intersection, which bounds the overlap and
    therefore the size of any match. This avoids an all-pairs comparison of texts that share a
    template or quote the same passage. Texts that cannot match anything are dropped.
    """

    def compute_shingles(column: pa.Array) -> pa.Array:
        sets = shingle_sets(
            split_words(to_utf8_bytes(column), WHITESPACE_TRANSLATION),
            similarity.shingle_words,
        )
        return to_list_array(sets.values, sets.offsets)

    candidates = texts.join(assignments.select("item").distinct(), "item")
    candidates = candidates.select(
        "item", map_texts(compute_shingles, "array<bigint>", col("text")).alias("set")
    )
    # Add a sentinel shingle per item so that items with no unique shingles survive the filter.
    shingle = explode(array_append("set", xxhash64("item"))).alias("shingle")
    overlap_stats = (
        candidates.select("item", size("set").cast("bigint").alias("n"), shingle)
        .groupBy("shingle")
        .agg(
            count("*").alias("holders"),
            F.min("item").alias("item"),
            F.min("n").alias("n"),
        )
        .filter(col("holders") == 1)
        .groupBy("item", "n")
        .agg((col("n") + 1 - count("*")).alias("shared"))
    )
    n, shared, (numerator, denominator) = (
        col("n"),
        col("shared"),
        similarity.ratio.as_integer_ratio(),
    )
    max_match_size = (
        call_function("div", shared * (numerator + denominator), lit(numerator)) - n
    )
    level = when(col("is_guest"), max_match_size).otherwise(n).alias("level")
    eligible = assignments.join(
        overlap_stats.filter(shared * denominator >= n * numerator), "item"
    )
    return eligible.select(*assignments.columns, level)


def _find_similar_pairs(
    assignments: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    tile_bytes: int,
) -> DataFrame:
    """Return edges from each probe row to similar build rows in its ``group``, up to its ``level``.

    Both sides are sorted by level and split into blocks of about ``tile_bytes``. A task holds one
    tile (a block from each side), and a text is sent only to tiles where it has candidate matches.
    """
    is_probe = col("is_guest")
    weight = col("weight")
    assignments = stored(
        assignments.withColumn("tier", xxhash64("group", "level", is_probe)), "seats"
    )

    def sum_bytes(side: Column, window: Window) -> Column:
        return F.sum(weight * side.cast("int")).over(window)

    def get_block_ids(start: Column, end: Column) -> Column:
        first, last = (
            call_function("div", offset, lit(tile_bytes)) for offset in (start, end - 1)
        )
        return when(start < end, sequence(first, last))

    def assign_block(cumulative_col: str) -> Column:
        offset = col(cumulative_col) - weight + pmod(xxhash64("item"), weight)
        return get_block_ids(offset, offset + 1)

    # A group has one tier per level and side, regardless of how many texts it contains.
    group_window = Window.partitionBy("group")
    tiers = (
        assignments.groupBy("group", "level", is_probe, "tier")
        .agg(F.sum(greatest("size", lit(_ROW_BYTES))).alias("weight"))
        .select(
            "tier",
            weight,
            sum_bytes(~is_probe, group_window.orderBy("level", is_probe)).alias(
                "hosts_so_far"
            ),
            sum_bytes(is_probe, group_window.orderBy("level", is_probe)).alias(
                "guests_so_far"
            ),
            sum_bytes(is_probe, group_window).alias("all_guests"),
        )
    )
    lower_build_blocks = get_block_ids(lit(0), col("hosts_so_far"))
    higher_probe_blocks = get_block_ids(col("guests_so_far"), col("all_guests"))
    probe_blocks = when(is_probe, assign_block("guests_so_far")).otherwise(
        higher_probe_blocks
    )
    build_blocks = when(is_probe, lower_build_blocks).otherwise(
        assign_block("hosts_so_far")
    )
    tiles = (
        assignments.join(tiers, "tier")
        .withColumn("guests", explode(probe_blocks))
        .withColumn("hosts", explode(build_blocks))
        .select(
            xxhash64("group", "guests", "hosts").alias("tile"),
            is_probe,
            "item",
            "component",
        )
        .join(texts, "item")
        .repartition("tile")
        .sortWithinPartitions("tile", "is_guest")
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _iter_shingled_rows(batches, similarity.shingle_words)
        ratio = similarity.ratio
        edges = (
            pair
            for _, tile in groupby(rows, itemgetter(0))
            for pair in _links(tile, ratio)
        )
        while pairs := list(islice(edges, 65_536)):
            yield pa.record_batch(
                [pa.array(endpoints, pa.int64()) for endpoints in zip(*pairs)],
                ["a", "b"],
            )

    return materialize_arrow_map(tiles, find_edges, "a bigint, b bigint", "links")


def _iter_shingled_rows(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[tuple]:
    for chunk in iter_chunks(batches):
        sets = shingle_sets(
            split_words(to_utf8_bytes(chunk["text"]), WHITESPACE_TRANSLATION),
            shingle_words,
        )
        columns = (
            chunk[name].to_pylist() for name in ("tile", "is_guest", "component")
        )
        yield from zip(*columns, np.split(sets.values, sets.offsets[1:-1]))


def _links(tile: Iterable[tuple], threshold: Fraction) -> Iterator[tuple[int, int]]:
    """Yield the fewest edges that merge the components of a tile's similar probe and build rows."""
    _, is_probe, components, sets = zip(*tile)
    n_build = is_probe.count(False)
    if not 0 < n_build < len(sets):
        return
    labels = np.array(components)
    sizes = np.array([len(build_set) for build_set in sets[:n_build]])
    starts = counts_to_offsets(sizes)[:-1]
    shingles, codes = np.unique(np.concatenate(sets[:n_build]), return_inverse=True)

    for probe_index, probe_set in enumerate(sets[n_build:], n_build):
        probe_label = labels[probe_index]
        in_other_component = labels[:n_build] != probe_label
        if not in_other_component.any():
            continue
        in_probe = np.zeros(len(shingles), np.int32)
        in_probe[locate(shingles, probe_set)[1]] = 1
        intersection = np.add.reduceat(in_probe[codes], starts, dtype=np.int32).astype(
            np.int64
        )
        union = sizes + len(probe_set) - intersection
        is_similar = intersection * threshold.denominator >= union * threshold.numerator
        matched_labels = list(
            set(labels[:n_build][is_similar & in_other_component].tolist())
        )
        yield from ((int(probe_label), label) for label in matched_labels)
        if matched_labels and probe_index + 1 < len(sets):
            labels[np.isin(labels, matched_labels)] = probe_label
