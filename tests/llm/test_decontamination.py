import pytest

from macadam.llm import queries, sql
from macadam.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, assert_rows_equal, get_final_physical_plan

ITEMS = [
    ("9", "a b c d"),
    ("10", "C, d; e"),
    ("10", "C, d; e"),
    ("x", "Été"),
    (None, "no id here"),
]
ITEMS += [("blank", " "), ("null", None)]


@pytest.fixture
def benchmark(spark):
    return table(spark, "item_id string, text string", ITEMS)


def test_benchmark_overlap_matches_sql(spark, tables):
    assert_matches_sql(
        queries.benchmark_overlap(spark, tables), sql.BENCHMARK_OVERLAP, tables
    )


@pytest.mark.parametrize("block_bytes", [25, 10_000])
def test_matches_are_independent_of_benchmark_block_size(spark, benchmark, block_bytes):
    texts = ["z A-b-c d e z a b c", "ends with a b", "c d", "no id here, Été été", None]
    matches = find_contamination(
        make_documents(spark, enumerate(texts)), benchmark, 3, block_bytes
    )
    assert [tuple(row[2:]) for row in matches.orderBy("doc_id").collect()] == [
        (10, 8, [(1, 5), (7, 3)], ["10", "9"]),
        (4, 0, [], []),
        (2, 0, [], []),
        (5, 4, [(0, 4)], ["x"]),
        (0, 0, [], []),
    ]


def test_removes_contaminated_documents_or_spans_and_preserves_edge_cases(
    spark, benchmark
):
    long_text = random_text("long", 200_000)
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a b"),
    ]
    docs = with_conflicting_columns(
        make_documents(
            spark, [*clean_rows, (50, f"{long_text}\nB, c. D and on"), (None, "Été")]
        )
    )
    filtered = drop_contaminated(docs, benchmark, window=3)
    assert filtered.columns == docs.columns
    assert_rows_equal(filtered.select("doc_id", "text"), clean_rows)
    without_spans = remove_contaminated_spans(docs, benchmark, window=3)
    assert_rows_equal(
        without_spans.select("doc_id", "text"),
        [*clean_rows, (50, f"{long_text}\nand on"), (None, "")],
    )
    assert (
        find_contamination(docs, benchmark.limit(0)).filter("n_hit = 0").count()
        == docs.count()
    )


def test_documents_are_scanned_once_and_never_shuffled(spark, typical_tables):
    plan = get_final_physical_plan(
        queries.benchmark_overlap(spark, typical_tables).filter("contaminated")
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
