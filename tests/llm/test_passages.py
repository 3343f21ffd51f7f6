import random
from itertools import groupby

from macadam.llm import queries
from macadam.llm.passages import remove_repeated_passages, repeated_windows, tune_bands
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    brute_force_clusters,
    random_text,
    spaced_words,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, sql_rows


def words_in_repeated_windows(texts: dict, window_size: int) -> set[tuple[int, int]]:
    first_doc_by_hash, repeated = {}, set()
    for doc_id, text in sorted(texts.items()):
        words = spaced_words(text)
        for start in range(len(words) - window_size + 1):
            if (
                first_doc_by_hash.setdefault(
                    hash(tuple(words[start : start + window_size])), doc_id
                )
                != doc_id
            ):
                repeated.update(
                    (doc_id, position) for position in range(start, start + window_size)
                )
    return repeated


def words_in_repeated_paragraphs(texts: dict) -> set[tuple[int, int]]:
    paragraphs = {}
    for doc_id, text in texts.items():
        start = 0
        for paragraph in text.split("\n"):
            paragraphs[doc_id, start, start + len(spaced_words(paragraph))] = paragraph
            start += len(spaced_words(paragraph))
    canonical_spans = brute_force_clusters(paragraphs, 5, 0.8)
    duplicate_spans = (
        span for span, canonical in canonical_spans.items() if canonical[0] != span[0]
    )
    return {
        (doc_id, position)
        for doc_id, start, end in duplicate_spans
        for position in range(start, end)
    }


def test_paragraph_and_window_removal_matches_brute_force(spark):
    rng = random.Random(0)
    shared_passages = [
        random_text(n, size)
        for n, size in enumerate([3, 8, 20, 30, 49, 50, 70, 150, 200])
    ]

    def sample_passage() -> str:
        if rng.random() < 0.4:
            return random_text(rng.random(), rng.randrange(40))
        return apply_random_edits(
            rng.choice(shared_passages), rng.random(), rng.choice([0, 0, 1, 3])
        )

    texts = {
        n: "".join(sample_passage() + rng.choice(" \n\n") for _ in range(6))
        for n in range(120)
    }
    repeated = words_in_repeated_windows(texts, 50) | words_in_repeated_paragraphs(
        texts
    )
    assert repeated > words_in_repeated_windows(texts, 50)

    result = remove_repeated_passages(
        make_documents(spark, texts.items()).repartition(4)
    ).collect()
    assert sorted(row.doc_id for row in result) == list(texts)
    for row in result:
        indexed_words = enumerate(spaced_words(texts[row.doc_id]))
        retained_words, removed_spans = [], []
        for is_repeated, run in groupby(
            indexed_words, lambda item: (row.doc_id, item[0]) in repeated
        ):
            positions, run_words = zip(*run)
            if is_repeated and len(positions) >= 50:
                removed_spans.append((positions[0], len(positions)))
            else:
                retained_words += run_words
        assert (
            list(map(tuple, row.removed)) == removed_spans
            and spaced_words(row.text) == retained_words
        )
        assert row.n_removed_words == sum(size for _, size in removed_spans)


def test_repeated_windows_are_exact_for_small_vocabularies(spark):
    texts = {n: random_text(n, n % 60, vocabulary=1 + n % 3) for n in range(150)}
    spans = repeated_windows(make_documents(spark, texts.items()), 9).collect()
    actual = {
        (s.doc_id, s.first_word + offset) for s in spans for offset in range(s.n_words)
    }
    assert actual == words_in_repeated_windows(texts, 9)


def test_handles_edge_case_rows(spark):
    passage = random_text("passage", 60)
    long_text = random_text("long", 40_000)
    unchanged = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (20, f"{passage}\n{passage}"),
        (21, long_text),
        (21, long_text),
    ]
    changed = {
        (None, f"Été\n{passage.upper()}\nend"): "Été\nend",
        (30, passage): "",
        (30, f"start\r\n{long_text}"): "start",
    }
    result_df = remove_repeated_passages(
        with_conflicting_columns(make_documents(spark, [*unchanged, *changed]))
    )
    expected = unchanged + [(doc_id, text) for (doc_id, _), text in changed.items()]
    assert_rows_equal(
        result_df.select("doc_id", "text", "n_words"),
        [(*row, "mine") for row in expected],
    )


def test_query_removes_long_repeats_and_preserves_other_texts(spark, tables):
    before = dict(sql_rows("SELECT doc_id, text FROM documents", tables))
    after = queries.texts_without_repeats(spark, tables).collect()
    assert sorted(row.doc_id for row in after) == sorted(before)
    assert not words_in_repeated_windows({row.doc_id: row.text for row in after}, 50)
    assert all(
        row.text == before[row.doc_id] for row in after if not row.n_removed_passages
    )
    assert sum(row.n_removed_passages > 0 for row in after) <= 0.2 * len(after)


def test_lsh_bands_meet_recall_at_threshold():
    for threshold in (0.5, 0.8, 0.95, 1.0):
        num_bands, rows_per_band = tune_bands(threshold, 0.999)
        assert 1 - (1 - threshold**rows_per_band) ** num_bands >= 0.999
