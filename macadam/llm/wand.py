"""Block-max WAND within one shard of the search index.

Based on Ding and Suel, "Faster top-k document retrieval using block-max indexes" (2011), with
blocks aligned on document indices. Pivots are evaluated in batches so NumPy can vectorize the work.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from macadam.llm.arrays import locate, counts_to_offsets, concat_ranges

# Scores are summed in fixed point, as integer multiples of this unit. Sums are exact in any order,
# so identical documents tie exactly and rounding never pushes an upper bound below a score.
SCORE_UNIT = 2.0**-30
BLOCK_DOCS = 16
# Posting lists covering at least 1/N of the documents use block-max skipping, not a full scan.
_LONG_LIST_DIVISOR = 8


class Bm25(NamedTuple):
    k1: float
    b: float
    mean_length: float


class QueryBatch(NamedTuple):
    """Queries in CSR layout: ``uses[offsets[q]:offsets[q + 1]]`` indexes query ``q``'s ``terms``."""

    ids: pa.Array
    terms: np.ndarray
    weights: np.ndarray
    uses: np.ndarray
    offsets: np.ndarray


class TopKResults:
    """A query's current top-k documents and the score ``threshold`` a candidate must reach."""

    def __init__(self, k: int, threshold: float):
        self.k = k
        self.threshold = threshold
        self.ids = np.zeros(0, np.int64)
        self.points = np.zeros(0)

    def offer(self, ids: np.ndarray, scores: np.ndarray) -> None:
        meets_threshold = scores >= self.threshold
        if meets_threshold.any():
            ids = np.concatenate([self.ids, ids[meets_threshold]])
            scores = np.concatenate([self.points, scores[meets_threshold]])
            top_indices = np.lexsort((ids, -scores))[: self.k]
            self.ids, self.points = ids[top_indices], scores[top_indices]
            if len(top_indices) == self.k:
                self.threshold = self.points[-1]


class Shard(NamedTuple):
    """Inverted index mapping sorted ``terms`` to local document indices and term frequencies."""

    doc_ids: np.ndarray
    lengths: np.ndarray
    terms: np.ndarray
    list_sizes: np.ndarray
    postings: np.ndarray
    frequencies: np.ndarray

    def search(
        self, queries: QueryBatch, results: list[TopKResults], bm25: Bm25
    ) -> None:
        """Update each query's top-k results in place with candidates from this shard."""
        scorer = _Scorer(self, bm25)
        term_to_list = np.full(len(queries.terms), -1)
        found, list_ids = locate(self.terms, queries.terms)
        term_to_list[found] = list_ids
        for top_k, term_indices in zip(
            results, np.split(queries.uses, queries.offsets[1:-1])
        ):
            term_indices = term_indices[term_to_list[term_indices] >= 0]
            scorer.search(
                term_to_list[term_indices], queries.weights[term_indices], top_k
            )


class _Scorer:
    """Precomputed BM25 impacts for a shard, with per-list maxima and block maxima for long lists."""

    def __init__(self, shard: Shard, bm25: Bm25):
        self.shard = shard
        self.starts = counts_to_offsets(shard.list_sizes)[:-1]
        length_norms = bm25.k1 * (
            1 - bm25.b + bm25.b * shard.lengths / bm25.mean_length
        )
        self.impacts = shard.frequencies * (bm25.k1 + 1.0)
        self.impacts /= shard.frequencies + length_norms[shard.postings]
        self.list_max = np.maximum.reduceat(self.impacts, self.starts)

        n_blocks = -(-len(shard.doc_ids) // BLOCK_DOCS)
        long_lists = np.flatnonzero(
            shard.list_sizes * _LONG_LIST_DIVISOR >= n_blocks * BLOCK_DOCS
        )
        self.row_of_list = np.full(len(shard.terms), -1)
        self.row_of_list[long_lists] = np.arange(len(long_lists))
        self.by_doc = np.zeros((len(long_lists), n_blocks * BLOCK_DOCS))
        for row, (start, size) in enumerate(
            zip(self.starts[long_lists], shard.list_sizes[long_lists])
        ):
            entries = slice(start, start + size)
            self.by_doc[row, shard.postings[entries]] = self.impacts[entries]
        self.block_max = self.by_doc.reshape(len(long_lists), n_blocks, BLOCK_DOCS).max(
            axis=2
        )

    def search(
        self, list_ids: np.ndarray, weights: np.ndarray, top_k: TopKResults
    ) -> None:
        list_bounds = np.ceil(weights * self.list_max[list_ids])
        if list_bounds.sum() < top_k.threshold:
            return
        rows = self.row_of_list[list_ids]
        is_long = rows >= 0
        partial_scores = self._walk(list_ids[~is_long], weights[~is_long])
        rows = rows[is_long]
        weights = weights[is_long, None]

        # A pivot is a document whose upper bound, using the long lists' maxima, meets the
        # threshold. It is fully scored only if its tighter block-max bound does too.
        pivots = np.flatnonzero(
            partial_scores >= top_k.threshold - list_bounds[is_long].sum()
        )
        block_bounds = np.ceil(weights * self.block_max[rows]).sum(axis=0)
        bounds = partial_scores[pivots] + block_bounds[pivots // BLOCK_DOCS]

        # Score pivots with the highest bounds first to raise the threshold and prune the rest.
        batch_size = 2 * top_k.k
        while (is_candidate := bounds >= top_k.threshold).any():
            pivots = pivots[is_candidate]
            bounds = bounds[is_candidate]
            batch_indices = np.argpartition(-bounds, min(batch_size, len(bounds) - 1))[
                :batch_size
            ]
            docs = pivots[batch_indices]
            scores = partial_scores[docs] + np.ceil(
                weights * self.by_doc[rows[:, None], docs]
            ).sum(axis=0)
            top_k.offer(self.shard.doc_ids[docs], scores)
            bounds[batch_indices] = 0
            batch_size = min(4 * batch_size, 4096)

    def _walk(self, list_ids: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Scan the given posting lists and return each document's partial score."""
        sizes = self.shard.list_sizes[list_ids]
        entries = concat_ranges(self.starts[list_ids], sizes)
        scores = np.ceil(np.repeat(weights, sizes) * self.impacts.take(entries))
        return np.bincount(
            self.shard.postings.take(entries), scores, len(self.shard.doc_ids)
        )
