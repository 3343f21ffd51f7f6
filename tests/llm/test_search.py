import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from macadam.llm import queries, sql
from macadam.llm.search import build_index
from macadam.llm.wand import SCORE_UNIT, Bm25, TopKResults, QueryBatch, Shard
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    alphanumeric_words,
    make_documents,
    with_conflicting_columns,
)
from tests.support import sql_rows


def zipf_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{int(3000 ** rng.random())}" for _ in range(num_words))


def brute_force_search(
    docs: list[tuple], query_rows: list[tuple], k: int
) -> list[tuple]:
    term_freqs = [
        (doc_id, Counter(alphanumeric_words(text)))
        for doc_id, text in docs
        if doc_id is not None
    ]
    doc_freqs = Counter(term for _, tf in term_freqs for term in tf)
    avg_doc_length = sum(tf.total() for _, tf in term_freqs) / len(term_freqs)

    def compute_bm25(terms: set, tf: Counter) -> float:
        length_norm = 1.2 * (0.25 + 0.75 * tf.total() / avg_doc_length)
        return math.fsum(
            math.log((len(term_freqs) + 1) / (doc_freqs[t] + 0.5))
            * tf[t]
            * 2.2
            / (tf[t] + length_norm)
            for t in terms & tf.keys()
        )

    hits = []
    for query_id, text in query_rows:
        terms = set(alphanumeric_words(text))
        ranked = sorted(
            (-compute_bm25(terms, tf), doc_id)
            for doc_id, tf in term_freqs
            if terms & tf.keys()
        )
        hits += [
            (query_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(ranked[:k], 1)
        ]
    return hits


def assert_same_hits(actual, expected):
    actual, expected = (
        sorted(map(tuple, rows), key=repr) for rows in (actual.collect(), expected)
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=1e-7
    )


def test_top_hits_match_sql(spark, tables):
    assert_same_hits(
        queries.best_matches(spark, tables), sql_rows(sql.BEST_MATCHES, tables)
    )


@pytest.mark.parametrize(
    "partitions, postings, block_terms", [(1, 1, 10**6), (11, 10**6, 700)]
)
def test_hits_match_brute_force_regardless_of_partitioning(
    spark, partitions, postings, block_terms
):
    texts = [zipf_text(n, n % 300) for n in range(1500)] + [zipf_text(7, 7)] * 40
    docs = [
        *enumerate([*texts, *EDGE_CASE_TEXTS, zipf_text(0, 50_000)]),
        (7, texts[7]),
        (None, texts[7]),
    ]
    query_rows = [
        *docs[7:1500:50],
        *enumerate(EDGE_CASE_TEXTS, -10),
        (None, "W1 unknown"),
        docs[7],
    ]
    index = build_index(
        with_conflicting_columns(make_documents(spark, docs)).repartition(partitions),
        postings,
    )
    queries_df = with_conflicting_columns(
        make_documents(spark, query_rows).toDF("query_id", "text")
    )
    assert index.shards.count() > 1
    assert_same_hits(
        index.search(queries_df, 5, block_terms=block_terms),
        brute_force_search(docs, query_rows, 5),
    )


def test_empty_index_returns_no_hits(spark):
    index = build_index(make_documents(spark, [(1, None), (2, "")]))
    assert index.search(
        make_documents(spark, [(1, "word")]).toDF("query_id", "text")
    ).isEmpty()


def test_block_max_pruning_skips_most_postings():
    class CountingTopKResults(TopKResults):
        scored = 0

        def offer(self, ids, scores):
            self.scored += len(ids)
            super().offer(ids, scores)

    doc_ids = np.arange(10_000)
    one = np.array([1])
    top_k = CountingTopKResults(k=2, threshold=1)
    frequencies = 1 + 5 * np.isin(doc_ids, [4000, 9000])
    shard = Shard(doc_ids, np.full(10_000, 20), one, one * 10_000, doc_ids, frequencies)
    query = QueryBatch(pa.array([0]), one, one / SCORE_UNIT, one - 1, np.array([0, 1]))
    shard.search(query, [top_k], Bm25(1.2, 0.75, 20))
    assert top_k.ids.tolist() == [4000, 9000] and top_k.scored < 100
