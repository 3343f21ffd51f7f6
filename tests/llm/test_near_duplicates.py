import random
from itertools import combinations

import pytest
from pyspark.sql.functions import length, lit

from macadam.llm import linking, queries, sql
from macadam.llm.components import connected_components
from macadam.llm.linking import SimilarityConfig, colliding, cluster_candidates
from macadam.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_clusters,
    compute_num_trees,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    is_similar,
    brute_force_clusters,
    random_text,
    shingles,
    reference_components,
    table,
    with_conflicting_columns,
    random_words,
)
from tests.support import assert_matches_sql, assert_rows_equal


def component_labels(components_df, vertices) -> dict:
    return reference_components(vertices, map(tuple, components_df.collect()))


def test_clusters_match_sql(spark, tables):
    result_df = queries.near_duplicate_documents(spark, tables)
    assert_matches_sql(result_df, sql.NEAR_DUPLICATE_CLASSES, tables)


def test_large_clusters_chains_and_shared_passages_match_brute_force(spark):
    base = random_text("base", 300)
    chain_words = random_words("chain", 400)
    passage = random_text("passage", 100)
    texts = [base] * 100 + [apply_random_edits(base, n, 1 + n % 9) for n in range(200)]
    texts += [" ".join(chain_words[start : start + 200]) for start in range(0, 200, 10)]
    texts += [f"{passage} {random_text(n, 5 + n // 4)}" for n in range(100)]
    random.Random(0).shuffle(texts)
    clusters_df = find_near_duplicate_clusters(
        make_documents(spark, enumerate(texts)).repartition(5), leaf_size=8
    )
    expected = brute_force_clusters(dict(enumerate(texts)), 5, 0.8)
    assert dict(clusters_df.select("doc_id", "component_id").collect()) == expected


def test_meets_recall_at_threshold_and_rejects_pairs_below_it(spark):
    rows = []
    for pair in range(2000):
        # The first 1000 pairs share 85 of 100 shingles; the rest share 84.
        words = [f"{pair}-{n}" for n in range(102)]
        rows += [
            (2 * pair, " ".join(words)),
            (2 * pair + 1, " ".join(words[: 87 - pair // 1000])),
        ]
    clusters_df = find_near_duplicate_clusters(
        make_documents(spark, rows), SimilarityConfig(3, 0.85)
    )
    duplicate_ids = [row.doc_id for row in clusters_df.filter("not kept").collect()]
    assert len(duplicate_ids) >= 995 and max(duplicate_ids) < 2000


def test_handles_edge_case_rows(spark):
    a = random_text("a", 40_000)
    b = random_text("b", 60)
    retained = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, None),
        (1, ""),
        (21, ""),
        (30, a),
        (30, b),
        (None, "lone"),
    ]
    duplicates = [
        (40, "ONE"),
        (None, b),
        (41, apply_random_edits(a, 0, 50)),
        (41, b),
        (30, a),
        (None, "lone"),
    ]
    docs_df = with_conflicting_columns(make_documents(spark, retained + duplicates))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows_equal(
        deduped_df.select("doc_id", "text", "is_copy"),
        [(*row, "mine") for row in retained],
    )


def link_as_one_bucket(spark, texts):
    items_df = table(spark, "item bigint, text string", enumerate(texts))
    members_df = items_df.select(
        lit(7).alias("bucket"), "item", length("text").alias("size")
    )
    return cluster_candidates(
        colliding(members_df), items_df, SimilarityConfig(), tile_bytes=5000
    )


def test_templated_texts_avoid_all_pairs_comparison(spark, monkeypatch):
    compared_count = spark.sparkContext.accumulator(0)
    original_links = linking._links

    def links_spy(tile, threshold):
        tile = list(tile)
        compared_count.add(len(tile))
        return original_links(tile, threshold)

    monkeypatch.setattr(linking, "_links", links_spy)
    texts = [apply_random_edits(random_text(0, 100), n, 5) for n in range(1000)] + [
        random_text(0, 100),
        random_text(0, 60),
    ]
    link_as_one_bucket(spark, texts)
    assert 1000 < compared_count.value < 10_000


@pytest.mark.parametrize("lengths", [1, 30])
def test_bucket_tiling_preserves_connectivity(spark, lengths):
    texts = [
        apply_random_edits(random_text(n % 7, 100 + n % lengths), n, 1 + n % 4)
        for n in range(140)
    ]
    components_df = link_as_one_bucket(spark, texts)
    shingle_sets = [shingles(text, 5) for text in texts]
    edges = [
        (a, b)
        for a, b in combinations(range(140), 2)
        if is_similar(shingle_sets[a], shingle_sets[b], 0.8)
    ]
    assert edges and component_labels(
        components_df, range(140)
    ) == reference_components(range(140), edges)


@pytest.mark.parametrize("task_links", [100, 10_000])
def test_components_are_independent_of_edges_per_task(spark, task_links):
    rng = random.Random(1)
    edges = [(n, n + 1) for n in range(300)] + [(400, n) for n in range(400, 700)]
    edges += [(rng.randrange(700, 1000), rng.randrange(700, 1000)) for _ in range(150)]
    components_df = connected_components(
        table(spark, "a bigint, b bigint", edges), task_links
    )
    assert component_labels(components_df, range(1000)) == reference_components(
        range(1000), edges
    )
    vertices = {vertex for edge in edges for vertex in edge}
    assert components_df.count() == len(vertices)
    n_components = len(set(reference_components(vertices, edges).values()))
    assert components_df.select("component").distinct().count() == n_components


def test_num_trees_increases_with_recall_depth_and_distance():
    baseline = compute_num_trees(0.85, 8, 0.99)
    assert baseline < min(
        compute_num_trees(0.85, 8, 0.999), compute_num_trees(0.85, 16, 0.99)
    )
    assert (
        compute_num_trees(1.0, 8, 0.99)
        == 1
        < baseline
        < compute_num_trees(0.7, 8, 0.99)
    )
