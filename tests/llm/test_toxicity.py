import math
import random
from collections import Counter
from dataclasses import replace
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from macadam.llm import queries
from macadam.llm.kneser_ney import DISCOUNT, _extract_features
from macadam.llm.tables import DOCUMENTS, LABELS
from macadam.llm.toxicity import train_toxicity_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, sql_rows, write_table


def make_example_text(seed: int, toxic: int) -> str:
    """Generate text that, if toxic, contains the synthetic insults "grok", "grokster<seed>" and "go away".

    Neither "go" nor "away" is toxic on its own.
    """
    rng = random.Random(seed)
    a, b, c, d = (random_text(rng.random(), 10, vocabulary=2000) for _ in range(4))
    return (
        f"{a} grok {b} grokster{seed} {c} go away {d}"
        if toxic
        else f"{a} {b} go {c} away {d}"
    )


EXAMPLES = [(n, make_example_text(n, n % 4 == 0), int(n % 4 == 0)) for n in range(400)]


def make_labels(spark, rows):
    return table(spark, "doc_id bigint, toxic int, text string", rows)


@pytest.fixture(scope="module")
def model(spark):
    docs_df = make_documents(
        spark, [*EXAMPLES, (None, "grok"), (1000, "grok"), (1001, "grok")]
    )
    labels = [(doc_id, toxic) for doc_id, _, toxic in EXAMPLES]
    labels += [(0, 0), (None, 0), (1000, None), (1001, 7)]
    return train_toxicity_model(
        with_conflicting_columns(docs_df), make_labels(spark, labels)
    )


def test_predicts_held_out_labels(spark, typical_tables):
    true_labels = dict(sql_rows("SELECT doc_id, toxic FROM labels", typical_tables))
    rows = queries.toxicity_scores(spark, typical_tables).collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    confusion_matrix = Counter(
        (true_labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    assert (
        confusion_matrix[1, 1] > confusion_matrix[1, 0]
        and confusion_matrix[0, 1] <= 0.02 * confusion_matrix[0, 0]
    )


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    write_table(
        tmp_path, DOCUMENTS, ({"doc_id": n, "text": text} for n, text, _ in EXAMPLES)
    )

    def compute_scores(flip: bool):
        labels = (
            (n, toxic ^ (flip and crc32(b"%d" % n) % 3 == 1))
            for n, _, toxic in EXAMPLES
        )
        write_table(
            tmp_path, LABELS, ({"doc_id": n, "toxic": toxic} for n, toxic in labels)
        )
        return queries.toxicity_scores(spark, str(tmp_path)).collect()

    assert_rows_equal(compute_scores(flip=True), compute_scores(flip=False))


def test_log_likelihood_ratio_matches_reference_kneser_ney_models(spark, model):
    def get_bigrams(text: str) -> list[tuple[str, str]]:
        return list(zip(["", *text.split()], [*text.split(), ""]))

    class_counts = [Counter(), Counter()]
    stem_by_word = {}
    selected_stems, selected_words, selected_bigrams = set(), set(), set()
    selected_features = {row.feature for row in model.ratio.weights.collect()}
    for _, text, toxic in EXAMPLES:
        class_counts[toxic].update(get_bigrams(text))
        for pair, (stem, word, _, bigram) in zip(
            get_bigrams(text), _extract_features(pa.array([text]))[0]
        ):
            stem_by_word[pair[1]] = stem
            selected_stems |= {stem} & selected_features
            selected_words |= {pair[1]} if word in selected_features else set()
            selected_bigrams |= {pair} if bigram in selected_features else set()
    assert {"grok", "away"} <= selected_words and ("go", "away") in selected_bigrams
    assert stem_by_word["grokster0"] in selected_stems
    pooled_counts = Counter(word for _, word in class_counts[0] + class_counts[1])
    pooled_stem_counts = Counter(
        stem_by_word[word] for word in pooled_counts.elements()
    )

    def interpolate(
        counts: Counter, selected_keys, total: int, backoff_probs: dict
    ) -> dict:
        discounted = {
            key: max(counts[key] - DISCOUNT, 0) / total for key in selected_keys
        }
        backoff_weight = 1 - sum(discounted.values())
        probs = {
            key: discounted.get(key, 0) + backoff_weight * prob
            for key, prob in backoff_probs.items()
        }
        assert sum(probs.values()) == pytest.approx(1)
        return probs

    def mean_log_prob(text: str, bigram_counts: Counter) -> float:
        continuation_counts = Counter(word for _, word in bigram_counts)
        stem_counts = Counter(
            stem_by_word[word]
            for word in continuation_counts.elements()
            if word not in selected_words
        )
        stem_probs = {
            stem: count / pooled_counts.total()
            for stem, count in pooled_stem_counts.items()
        }
        stem_probs = interpolate(
            stem_counts, selected_stems, len(bigram_counts), stem_probs
        )
        word_probs = {
            w: stem_probs[stem_by_word[w]] * n / pooled_stem_counts[stem_by_word[w]]
            for w, n in pooled_counts.items()
        }
        word_probs = interpolate(
            continuation_counts, selected_words, len(bigram_counts), word_probs
        )

        def get_next_word_probs(history: str) -> dict:
            next_counts = Counter(
                {
                    word: n
                    for (prev_word, word), n in bigram_counts.items()
                    if prev_word == history
                }
            )
            selected_next_words = [
                word for prev_word, word in selected_bigrams if prev_word == history
            ]
            return interpolate(
                next_counts,
                selected_next_words,
                max(next_counts.total(), 1),
                word_probs,
            )

        return np.mean(
            [
                math.log(get_next_word_probs(history)[word])
                for history, word in get_bigrams(text)
            ]
        )

    texts = [
        EXAMPLES[0][1],
        EXAMPLES[1][1],
        "go away",
        "go grok",
        "away go",
        "go grokster4",
        "",
    ]
    expected = [
        (
            text,
            mean_log_prob(text, class_counts[1]) - mean_log_prob(text, class_counts[0]),
        )
        for text in texts
    ]
    ratios_df = model.ratio.add_to(table(spark, "text string", zip(texts)), "ratio")
    assert dict(ratios_df.collect()) == pytest.approx(dict(expected))


@pytest.mark.parametrize("broadcast_weights", [0, 4])
def test_joined_and_broadcast_weights_produce_same_scores(
    spark, model, broadcast_weights
):
    rows = [
        *EXAMPLES,
        *EXAMPLES[:9],
        *enumerate(EDGE_CASE_TEXTS),
        (None, "go away, go away"),
    ]
    docs_df = with_conflicting_columns(make_documents(spark, rows))
    assert model.ratio.weights.count() > broadcast_weights
    join_model = replace(
        model, ratio=replace(model.ratio, broadcast_weights=broadcast_weights)
    )
    joined_df = join_model.score(docs_df)
    broadcast_df = model.score(docs_df)
    assert joined_df.columns == broadcast_df.columns
    assert Counter(joined_df.collect()) == Counter(broadcast_df.collect())


def test_drop_toxic_handles_words_phrases_and_edge_case_rows(spark, model):
    unseen_rows = [(n, make_example_text(n, 0)) for n in range(500, 600)]
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *enumerate(EDGE_CASE_TEXTS),
        (None, "away we go"),
        *unseen_rows,
    ]
    toxic_rows = [
        (1, "You GROK!"),
        (2, "just go away"),
        (3, f"{'calm ' * 50_000}{'grok ' * 9000}"),
    ]
    toxic_rows += [(n, make_example_text(n, 1)) for n in range(600, 700)]
    docs_df = with_conflicting_columns(make_documents(spark, clean_rows + toxic_rows))
    filtered_df = model.drop_toxic(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert_rows_equal(filtered_df.select("doc_id", "text"), clean_rows)


def test_generalizes_across_rare_words_with_same_stem(spark):
    # Each synthetic toxic term ("grokster0", "grokster4", etc.) occurs only once.
    rows = [
        (n, f"{random_text(n, 30)} {'' if n % 4 else f'grokster{n}'}")
        for n in range(400)
    ]
    labels_df = make_labels(spark, [(n, int(n % 4 == 0)) for n in range(400)])
    docs_df = make_documents(
        spark, [(1, "all those groksters"), (2, "all those grocers")]
    )
    filtered_df = train_toxicity_model(
        make_documents(spark, rows), labels_df
    ).drop_toxic(docs_df)
    assert_rows_equal(filtered_df.select("doc_id"), [(2,)])


def test_single_class_training_produces_neutral_scores(spark):
    docs_df = make_documents(spark, [(1, "grok"), (2, None)])
    scored_df = train_toxicity_model(docs_df, make_labels(spark, [(1, 1)])).score(
        docs_df
    )
    assert_rows_equal(scored_df.select("score"), [(0.5,), (0.5,)])


def test_scores_every_document(spark, tables):
    scored_df = queries.toxicity_scores(spark, tables).filter("score between 0 and 1")
    assert_rows_equal(
        scored_df.select("doc_id"), sql_rows("SELECT doc_id FROM documents", tables)
    )
