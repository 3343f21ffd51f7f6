import corpus_pipeline
from macadam.llm.steps import stored
from macadam.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, sql_rows, create_dataframe, write_table


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    passage = random_text("passage", 60)
    question = random_text("question", 20)
    clean = [(n, random_text(n, 100)) for n in range(150)] + [
        (150, f"{random_text(150, 30)} {passage}")
    ]
    clean += [*enumerate(EDGE_CASE_TEXTS, 160), (None, random_text("long", 30_000))]
    duplicate_row = clean[0]
    # "grok" is a synthetic toxic term used for this test.
    toxic = [
        (n, f"{random_text(n, 50)} grok {random_text(-n, 50)} grok")
        for n in range(200, 240)
    ]
    near_duplicates = [(300, clean[1][1]), (301, apply_random_edits(clean[2][1], 0, 1))]
    with_passage = (400, f"{random_text(400, 90)} {passage} end")
    trimmed = (400, f"{random_text(400, 90)} end")
    excerpt = (401, passage)
    contaminated = (500, f"{random_text(500, 90)} {question}")
    labels = (
        {"doc_id": n, "toxic": int(n >= 200)} for n in [*range(100), *range(200, 230)]
    )
    write_table(tmp_path, LABELS, labels)
    write_table(tmp_path, BENCHMARK, [{"item_id": 1, "text": question}])

    rows = (
        {"doc_id": n, "text": text, "n_chars": text and len(text) or None}
        for n, text in [
            *clean,
            *toxic,
            *near_duplicates,
            with_passage,
            excerpt,
            contaminated,
        ]
    )
    docs_df = create_dataframe(spark, DOCUMENTS.schema, rows)
    expected_by_stage = [
        [*clean, duplicate_row, *near_duplicates, with_passage, excerpt, contaminated],
        [*clean, with_passage, excerpt, contaminated],
        [*clean, duplicate_row, trimmed, contaminated],
        [*clean, duplicate_row, trimmed],
        [*clean, duplicate_row, trimmed],
    ]
    for (name, stage), expected_docs in zip(
        corpus_pipeline.STAGES, expected_by_stage, strict=True
    ):
        docs_df = stored(
            docs_df.distinct().union(docs_df.filter("doc_id = 0").distinct()),
            "repeated",
        )
        docs_df = stage(spark, with_conflicting_columns(docs_df), str(tmp_path))
        docs_df = stored(docs_df.select(DOCUMENTS.columns), name)
        expected_rows = [
            (n, text, text and len(text) or None) for n, text in expected_docs
        ]
        assert_rows_equal(docs_df.select("doc_id", "text", "n_chars"), expected_rows)


def test_pipeline_outputs_unique_document_epoch_pairs(spark, tables):
    mixed_df = corpus_pipeline.run(spark, tables)
    assert mixed_df.dtypes[:-1] == [
        (f.name, f.dataType.simpleString()) for f in DOCUMENTS.schema
    ]
    output_keys = [tuple(row) for row in mixed_df.select("doc_id", "epoch").collect()]
    valid_keys = sql_rows("SELECT doc_id, unnest([1, 2, 3]) FROM documents", tables)
    assert len(set(output_keys)) == len(output_keys) and set(output_keys) <= set(
        valid_keys
    )
    assert bool(output_keys) == bool(valid_keys)
