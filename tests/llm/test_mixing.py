from collections import Counter

import pytest

from macadam.llm import queries, steps
from macadam.llm.mixing import assign_cyclic_weights, plan_mix
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    random_text,
    spaced_words,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_final_physical_plan, sql_rows

COLUMNS = "doc_id bigint, source string, text string"
WEIGHTS = "source string, weight double"


def expected_targets(
    sizes: dict, weights: dict, budget: float, max_epochs: float = 3
) -> dict:
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining = budget * sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            s: max_epochs * sizes[s]
            for s in uncapped
            if targets[s] > max_epochs * sizes[s]
        }
        if not newly_capped:
            return dict.fromkeys(sizes, 0) | capped | targets
        capped |= newly_capped


def assert_meets_targets(
    report: list, docs: list[tuple], weights: dict, budget: float = 1
):
    sizes = Counter()
    for _, source, text in docs:
        sizes[source] += len(spaced_words(text))
    expected = [
        (doc_id, len(spaced_words(text)), sizes[source])
        for doc_id, source, text in docs
    ]
    assert_rows_equal(
        [(row.doc_id, row.size, row.source_size) for row in report], expected
    )
    for source, target in expected_targets(sizes, weights, budget).items():
        source_rows = [row for row in report if row.source == source]
        assert all(
            row.target == pytest.approx(target) and row.taken <= 3 * row.size
            for row in source_rows
        )
        deviation = abs(sum(row.taken for row in source_rows) - target)
        assert deviation <= max(row.size for row in source_rows) / 2 + 1e-6


def test_source_mix_meets_targets(spark, tables):
    docs = sql_rows("SELECT doc_id, source, text FROM documents", tables)
    sources = sorted(
        {source for _, source, _ in docs}, key=lambda name: (name is None, name)
    )
    weights = {source: 1 + rank % 3 for rank, source in enumerate(sources)}
    assert_meets_targets(queries.source_mix(spark, tables).collect(), docs, weights)


def test_mix_is_monotonic_in_budget_and_deterministic(spark):
    docs = [
        (n, "hot" if n % 10 else "abc"[n % 3], random_text(n, 1 + n % 5))
        for n in range(20_000)
    ]
    weights = {"hot": 5.0, "a": 4.0, "b": 0.5, "c": 0.1}
    budgets = (0, 0.01, 0.3, 1, 5)
    docs_df = table(spark, COLUMNS, docs)
    weights_df = table(spark, WEIGHTS, weights.items())
    mix = plan_mix(docs_df, weights_df, budgets)
    previous_copies = Counter()
    for budget in budgets:
        report = mix.report(budget).collect()
        assert_meets_targets(report, docs, weights, budget)
        copies = Counter({row.doc_id: row.copies for row in report})
        assert previous_copies <= copies
        previous_copies = copies
    assert_rows_equal(
        plan_mix(docs_df.repartition(7), weights_df).report(), mix.report().collect()
    )


def test_handles_edge_case_rows(spark):
    docs = [(n, None, text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    docs += [(None, "twice", "a b")] * 2 + [(1, "blank", ""), (2, "unnamed", "a " * 99)]
    weights = [
        (None, 1.0),
        ("twice", 1.0),
        ("twice", 1.0),
        ("blank", 1.0),
        ("absent", 1.0),
    ]
    docs_df = with_conflicting_columns(table(spark, COLUMNS, docs))
    mixed_df = plan_mix(docs_df, table(spark, WEIGHTS, weights)).apply(docs_df)
    assert mixed_df.columns == docs_df.columns
    expected = [(*doc, epoch, "mine") for doc in docs[:-2] for epoch in (1, 2, 3)]
    assert_rows_equal(
        mixed_df.select("doc_id", "source", "text", "epoch", "quota"), expected
    )


def test_cyclic_weights_use_code_point_order_with_nulls_last(spark):
    sources = ["", "B", "a", "a10", "a2", "\uffff", "😀", None]
    docs_df = table(spark, "source string", [(source,) for source in sources[::-1] * 2])
    assert_rows_equal(
        assign_cyclic_weights(docs_df, [1, 2, 3]), zip(sources, [1.0, 2.0, 3.0] * 3)
    )


def test_no_step_runs_python_on_executors(spark, typical_tables, monkeypatch):
    plans, original_store = [], steps.store

    def store_spy(df, path):
        plans.append(get_final_physical_plan(df))
        return original_store(df, path)

    monkeypatch.setattr(steps, "store", store_spy)
    monkeypatch.delattr(steps, "_store_through_arrow")
    plans.append(get_final_physical_plan(queries.source_mix(spark, typical_tables)))
    assert len(plans) > 5
    assert not any(
        keyword in "".join(plans) for keyword in ("Python", "Arrow", "Pandas", "RDD")
    )
