import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from macadam.llm.words import (
    ALPHANUMERIC_TRANSLATION,
    WHITESPACE_TRANSLATION,
    compute_minhashes,
    compute_set_digests,
    shingle_sets,
    split_words,
    without_spans,
)
from tests.llm.corpus import (
    alphanumeric_words,
    apply_random_edits,
    random_text,
    shingles,
    spaced_words,
)

TEXTS = st.lists(st.text("aA1 \n\x00é,", max_size=40), max_size=6)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_hashes_match_iff_words_are_equal(texts):
    for translation, tokenize in (
        (WHITESPACE_TRANSLATION, spaced_words),
        (ALPHANUMERIC_TRANSLATION, alphanumeric_words),
    ):
        words = split_words([text.encode() for text in texts], translation)
        expected = [word for text in texts for word in tokenize(text)]
        assert [words.phrase(n, 1) for n in range(len(words.hashes))] == expected
        assert np.diff(words.offsets).tolist() == [
            len(tokenize(text)) for text in texts
        ]
        assert (
            len(set(zip(expected, words.hashes)))
            == len(set(expected))
            == len(set(words.hashes))
        )


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 5))
def test_digests_match_iff_shingle_sets_are_equal(texts, size):
    sets = shingle_sets(
        split_words([text.encode() for text in texts], WHITESPACE_TRANSLATION), size
    )
    expected = [frozenset(shingles(text, size)) for text in texts]
    digests = list(map(tuple, compute_set_digests(sets)))
    assert np.diff(sets.offsets).tolist() == list(map(len, expected))
    assert len(set(zip(expected, digests))) == len(set(expected)) == len(set(digests))


def test_minhash_estimates_are_unbiased_with_binomial_variance():
    pairs = [
        (random_text(n, 200), apply_random_edits(random_text(n, 200), n, 8))
        for n in range(300)
    ]
    texts = [text.encode() for pair in pairs for text in pair]
    signatures = compute_minhashes(
        shingle_sets(split_words(texts, WHITESPACE_TRANSLATION), 3), 128
    )
    set_pairs = [(shingles(a, 3), shingles(b, 3)) for a, b in pairs]
    jaccard = np.array([len(a & b) / len(a | b) for a, b in set_pairs])
    estimates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    z_scores = (estimates - jaccard) / np.sqrt(jaccard * (1 - jaccard) / 128)
    assert abs(z_scores.mean()) < 0.2 and 0.85 < z_scores.std() < 1.15


@pytest.mark.parametrize(
    "text, spans, expected",
    [
        ("a b\nc d e", [(2, 2)], "a b\ne"),
        ("a b c\n\nd", [(1, 2)], "a\n\nd"),
        (" é b c d ", [(1, 1)], " é c d "),
        ("a b c d", [(0, 1), (3, 1)], "b c"),
        (" a b\n", [(0, 2)], ""),
        (" a ", [], " a "),
        (None, [], None),
    ],
)
def test_span_removal_keeps_higher_priority_separator(text, spans, expected):
    spans_type = pa.list_(pa.struct({"first_word": pa.int64(), "n_words": pa.int64()}))
    result = without_spans(
        pa.array([text], pa.string()),
        pa.array([spans], spans_type),
        WHITESPACE_TRANSLATION,
    )
    assert result.to_pylist() == [expected]
