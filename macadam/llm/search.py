"""Exact top-k BM25 search over a sharded inverted index, with block-max WAND pruning.

Shards are built within each input partition, without a shuffle. They store raw counts; corpus
statistics are applied at search time, so scores do not depend on how documents are sharded.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    count,
    desc,
    explode,
    inline,
    row_number,
    size,
)

from macadam.llm.arrays import (
    Multisets,
    build_multisets,
    to_list_array,
    locate,
    counts_to_offsets,
    concat_ranges,
)
from macadam.llm.frames import (
    to_utf8_bytes,
    split_into_blocks,
    map_texts,
    iter_chunks,
    broadcast_model,
)
from macadam.llm.steps import stored, materialize_arrow_map
from macadam.llm.wand import SCORE_UNIT, Bm25, TopKResults, QueryBatch, Shard
from macadam.llm.words import ALPHANUMERIC_TRANSLATION, split_words

SHARD_POSTINGS = 2_500_000
# Number of query terms per broadcast. Larger query sets need multiple passes over the index.
BLOCK_TERMS = 2_000_000
# Every Nth shard is searched first to seed the pruning thresholds for the remaining shards.
_SHARD_SAMPLE_INTERVAL = 8

_SHARD_SCHEMA = """doc_ids array<bigint>, lengths array<bigint>, terms array<bigint>,
    list_sizes array<bigint>, postings binary, frequencies binary, is_scout boolean"""


@dataclass(frozen=True)
class SearchIndex:
    """Inverted index with one row per shard, per-term document frequencies and corpus totals."""

    shards: DataFrame
    vocabulary: DataFrame
    n_docs: int
    n_words: int

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        k1: float = 1.2,
        b: float = 0.75,
        block_terms: int = BLOCK_TERMS,
    ) -> DataFrame:
        """Return the top ``k`` documents for each row of ``queries`` (``query_id``, ``text``).

        The output has ``query_id``, a 1-based ``rank``, ``doc_id`` and ``score``. Queries are not
        truncated, and each distinct term counts once, with IDF ln(1 + (N - n + 0.5) / (n + 0.5)).
        Ties are broken by ascending ``doc_id``. A document must share a term with the query to
        match, so a null query or one without words returns nothing. Each row is a separate query,
        even if its id is null or duplicated.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        terms = map_texts(_distinct_terms, "array<bigint>", col("text")).alias("terms")
        query_terms = stored(
            queries.select(col("query_id").cast("bigint"), terms), "queries"
        )
        bm25 = Bm25(k1, b, mean_length=max(self.n_words, 1) / max(self.n_docs, 1))
        blocks = split_into_blocks(query_terms, size("terms") + k, block_terms)
        return reduce(
            DataFrame.union, (self._answer(block, k, bm25) for block in blocks)
        )

    def _answer(self, block: DataFrame, k: int, bm25: Bm25) -> DataFrame:
        spark = block.sparkSession
        queries = self._weigh(block)
        schema = "number bigint, query_id bigint, doc_id bigint, points double"
        rank = row_number().over(
            Window.partitionBy("number").orderBy(desc("points"), "doc_id")
        )
        get_queries = broadcast_model(spark, queries)

        def find_hits(shards: DataFrame, floors: np.ndarray) -> DataFrame:
            search = partial(
                _search_shards, get_queries, broadcast_model(spark, floors), k, bm25
            )
            return shards.mapInArrow(search, schema)

        def select_top_k(hits: DataFrame) -> DataFrame:
            return stored(
                hits.withColumn("rank", rank).filter(col("rank") <= k), "hits"
            )

        floors = np.ones(len(queries.ids))
        sample_hits = select_top_k(find_hits(self.shards.filter("is_scout"), floors))
        kth_hits = sample_hits.filter(col("rank") == k).toArrow()
        floors[kth_hits["number"].to_numpy()] = kth_hits["points"].to_numpy()
        top_hits = select_top_k(
            find_hits(self.shards.filter("not is_scout"), floors).union(
                sample_hits.drop("rank")
            )
        )
        score = col("points") * SCORE_UNIT
        return top_hits.select("query_id", "rank", "doc_id", score.alias("score"))

    def _weigh(self, block: DataFrame) -> QueryBatch:
        """Collect a bounded block of queries to the driver and compute each term's global IDF."""
        rows = block.toArrow()
        term_lists = rows["terms"].combine_chunks()
        terms, term_indices = np.unique(
            term_lists.flatten().to_numpy(), return_inverse=True
        )
        query_terms = broadcast(block.select(explode("terms").alias("term")).distinct())
        term_stats = self.vocabulary.join(query_terms, "term").toArrow()
        doc_freqs = np.zeros(len(terms))
        doc_freqs[locate(terms, term_stats["term"].to_numpy())[1]] = term_stats[
            "n_docs"
        ].to_numpy()
        weights = (
            np.log1p((self.n_docs - doc_freqs + 0.5) / (doc_freqs + 0.5)) / SCORE_UNIT
        )
        offsets = counts_to_offsets(term_lists.value_lengths().to_numpy())
        ids = rows["query_id"].combine_chunks()
        return QueryBatch(ids, terms, weights, term_indices.astype(np.int32), offsets)


def build_index(docs: DataFrame, shard_postings: int = SHARD_POSTINGS) -> SearchIndex:
    """Index the full text of each document, in shards of about ``shard_postings`` postings.

    Text is split on non-alphanumeric ASCII characters, ASCII letters are lowercased, and terms are
    stored as 64-bit hashes. Null and empty texts count as zero-length documents. Rows with a null
    id are dropped, and all other rows are separate documents. Empty input produces an empty index.
    """
    texts = docs.select(col("doc_id").cast("bigint"), "text").filter(
        col("doc_id").isNotNull()
    )
    shards = materialize_arrow_map(
        texts,
        partial(_build_shards_with_sample_flag, shard_postings),
        _SHARD_SCHEMA,
        "index",
    )

    doc_freqs = shards.select(inline(arrays_zip("terms", "list_sizes"))).toDF(
        "term", "n_docs"
    )
    vocabulary = stored(
        doc_freqs.groupBy("term").agg(F.sum("n_docs").alias("n_docs")), "vocabulary"
    )
    lengths = shards.select(explode("lengths").alias("length"))
    n_docs, n_words = lengths.agg(count("*"), F.sum("length")).first()
    return SearchIndex(shards, vocabulary, n_docs, n_words or 0)


def _term_counts(texts: pa.Array) -> tuple[Multisets, np.ndarray]:
    words = split_words(to_utf8_bytes(texts), ALPHANUMERIC_TRANSLATION)
    return build_multisets(words.hashes.view(np.int64), words.offsets), np.diff(
        words.offsets
    )


def _distinct_terms(texts: pa.Array) -> pa.Array:
    term_counts, _ = _term_counts(texts)
    return to_list_array(term_counts.values, term_counts.offsets)


def _build_shards_with_sample_flag(
    limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for i, shard in enumerate(
        _build_shards(limit, batches), TaskContext.get().partitionId()
    ):
        yield shard.append_column(
            "is_scout", pa.array([i % _SHARD_SAMPLE_INTERVAL == 0])
        )


def _build_shards(
    limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, buffer_size = [], 0
    for chunk in iter_chunks(batches):
        term_counts, lengths = _term_counts(chunk["text"])
        ids = chunk["doc_id"].to_numpy().copy()
        frequencies = term_counts.counts.astype(np.uint32)
        buffer.append(
            (
                ids,
                lengths,
                np.diff(term_counts.offsets),
                term_counts.values,
                frequencies,
            )
        )
        buffer_size += len(term_counts.values) + len(chunk)
        if buffer_size >= limit:
            yield _build_inverted_index(buffer)
            buffer_size = 0
    if buffer:
        yield _build_inverted_index(buffer)


def _build_inverted_index(buffer: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """Flush ``buffer`` into one shard, sorting documents by length to keep block maxima tight."""
    ids, lengths, n_terms, terms, frequencies = map(np.concatenate, zip(*buffer))
    buffer.clear()
    by_length = np.lexsort((ids, lengths))
    order = concat_ranges(counts_to_offsets(n_terms)[by_length], n_terms[by_length])
    terms = terms[order]
    frequencies = frequencies[order]
    postings = np.repeat(np.arange(len(ids), dtype=np.uint32), n_terms[by_length])
    order = np.argsort(terms, kind="stable")
    terms, list_sizes = np.unique(terms, return_counts=True)

    def to_list_row(values: np.ndarray) -> pa.Array:
        return to_list_array(values, np.array([0, len(values)]))

    def to_binary_row(values: np.ndarray) -> list[bytes]:
        return [values.astype(np.min_scalar_type(values.max(initial=0))).tobytes()]

    columns = {
        "doc_ids": to_list_row(ids[by_length]),
        "lengths": to_list_row(lengths[by_length]),
        "terms": to_list_row(terms),
        "list_sizes": to_list_row(list_sizes),
        "postings": to_binary_row(postings[order]),
        "frequencies": to_binary_row(frequencies[order]),
    }
    return pa.record_batch(columns)


def _search_shards(
    shared: Callable[[], QueryBatch],
    floors: Callable[[], np.ndarray],
    k: int,
    bm25: Bm25,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Search a partition's shards sequentially, keeping each query's threshold across shards."""
    queries = shared()
    results = [TopKResults(k, threshold) for threshold in floors()]
    if not results:
        return
    for batch in batches:
        for row in range(len(batch)):
            _deserialize_shard(batch, row).search(queries, results, bm25)
    query_indices = np.repeat(
        np.arange(len(results)), [len(top_k.ids) for top_k in results]
    )
    columns = {
        "number": query_indices,
        "query_id": queries.ids.take(query_indices),
        "doc_id": np.concatenate([top_k.ids for top_k in results]),
        "points": np.concatenate([top_k.points for top_k in results]),
    }
    yield pa.record_batch(columns)


def _deserialize_shard(shards: pa.RecordBatch, row: int) -> Shard:
    list_fields = [shards[name][row].values.to_numpy() for name in Shard._fields[:4]]
    n_postings = max(list_fields[-1].sum(), 1)
    buffers = (shards[name][row].as_buffer() for name in ("postings", "frequencies"))
    arrays = (
        np.frombuffer(data, f"u{len(data) // n_postings or 1}") for data in buffers
    )
    return Shard(*list_fields, *arrays)
