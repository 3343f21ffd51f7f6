"""Vectorized tokenization, n-gram hashing and shingling of text batches, using 64-bit hashes."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from macadam.llm.arrays import (
    GOLDEN_GAMMA,
    Multisets,
    build_multisets,
    mix64,
    counts_to_offsets,
    concat_ranges,
    generate_seeds,
)
from macadam.llm.frames import to_utf8_bytes

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def build_translation_table(separators: Iterable[int]) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps each separator to a space."""
    table = bytearray(bytes(range(256)).lower())
    for separator in separators:
        table[separator] = _SPACE
    return bytes(table)


# Split on ASCII whitespace and on non-alphanumeric ASCII characters, respectively.
WHITESPACE_TRANSLATION = build_translation_table(b" \t\n\v\f\r")
ALPHANUMERIC_TRANSLATION = build_translation_table(
    code for code in range(128) if not chr(code).isalnum()
)


class TokenizedTexts(NamedTuple):
    """A batch of texts tokenized into words.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` starts at byte ``origins[t]`` and contains
    the words from ``offsets[t]`` up to, but excluding, ``offsets[t + 1]``.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    origins: np.ndarray
    offsets: np.ndarray

    def phrase(self, first_word: int, n_words: int) -> bytes:
        return self.data[self.starts[first_word] : self.ends[first_word + n_words - 1]]

    def prefixes(self, n_bytes: int) -> np.ndarray:
        """Pack the first ``n_bytes`` bytes (at most eight) of each word into an integer."""
        lengths = np.minimum(self.ends - self.starts, n_bytes)
        return sliding_uint64_view(self.data)[self.starts] & _LOW_BYTE_MASKS[lengths]


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return a zero-copy view of ``data`` with one uint64 starting at each byte offset."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def split_words(texts: Sequence[bytes], table: bytes) -> TokenizedTexts:
    """Normalize and tokenize UTF-8 texts, hashing each word in full regardless of its length.

    ``table`` comes from ``build_translation_table``.
    """
    data = b" ".join([b"", *texts, b" " * 8]).translate(table)
    in_word = np.frombuffer(data, np.uint8) != _SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = boundaries[::2] + 1
    ends = boundaries[1::2] + 1
    chunks = sliding_uint64_view(data)

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            (chunks[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.view(np.uint64) * GOLDEN_GAMMA
        )

    lengths = ends - starts
    hashes = hash_chunks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_words] - 1) >> 3
    tail_starts = np.repeat(starts[long_words], n_tail_chunks) + 8 * concat_ranges(
        1, n_tail_chunks
    )
    tail_hashes = hash_chunks(
        tail_starts, np.repeat(ends[long_words], n_tail_chunks) - tail_starts
    )
    hashes[long_words] += np.add.reduceat(
        tail_hashes, counts_to_offsets(n_tail_chunks)[:-1]
    )

    origins = (
        counts_to_offsets(np.fromiter(map(len, texts), np.int64, len(texts)) + 1) + 1
    )
    return TokenizedTexts(
        data, starts, ends, hashes, origins, np.searchsorted(starts, origins)
    )


def without_spans(texts: pa.Array, spans: pa.Array, table: bytes) -> pa.Array:
    """Remove sorted spans (``first_word``, ``n_words``) from each text, preserving nulls."""
    originals = to_utf8_bytes(texts)
    words = split_words(originals, table)
    cleaned_texts = []
    for text, text_spans, origin, word_offset in zip(
        originals, spans.to_pylist(), words.origins, words.offsets
    ):
        boundaries = [0]
        for span in text_spans or ():
            first_word = word_offset + span["first_word"]
            boundaries += [
                words.starts[first_word] - origin,
                words.ends[first_word + span["n_words"] - 1] - origin,
            ]
        ends = [*boundaries[1::2], len(text)]
        cleaned_texts.append(
            _join_fragments(
                [text[start:end] for start, end in zip(boundaries[::2], ends)]
            )
        )
    is_null = texts.is_null().to_numpy(zero_copy_only=False)
    return pa.array(cleaned_texts, pa.binary(), mask=is_null).view(pa.string())


def _join_fragments(fragments: list[bytes]) -> bytes:
    """Join the fragments left after span removal, preserving paragraph breaks.

    Of the whitespace runs around a removed span, keep the one with more newlines, or the longer
    one on a tie.
    """
    parts, separator = [], b""
    for i, fragment in enumerate(fragments):
        lstripped = fragment.lstrip() if i else fragment
        separator = max(
            separator,
            fragment[: len(fragment) - len(lstripped)],
            key=lambda s: (s.count(b"\n"), len(s)),
        )
        stripped = lstripped if i == len(fragments) - 1 else lstripped.rstrip()
        if stripped:
            parts += [separator if parts else b"", stripped]
            separator = lstripped[len(stripped) :]
    return b"".join(parts)


class NgramHasher:
    """Polynomial rolling hash over word hashes, with constant-time lookup of any n-gram."""

    def __init__(self, hashes: np.ndarray):
        inverse = pow(int(GOLDEN_GAMMA), -1, 2**64)
        self._inverse_powers = np.full(len(hashes), inverse, np.uint64).cumprod()
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(
            hashes * np.full(len(hashes), GOLDEN_GAMMA).cumprod(), out=self._sums[1:]
        )

    def at(self, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        return (self._sums[starts + sizes] - self._sums[starts]) * self._inverse_powers[
            starts
        ]

    def windows(self, size: int) -> np.ndarray:
        """Return the hash of every full sliding window of ``size`` words."""
        differences = self._sums[size:] - self._sums[:-size]
        return differences * self._inverse_powers[: len(differences)]


def sliding_windows(
    words: TokenizedTexts, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start indices, sizes and per-text offsets of all windows of ``size`` words.

    A non-empty text with fewer than ``size`` words produces a single window.
    """
    n_words = np.diff(words.offsets)
    n_windows = np.maximum(n_words - size + 1, n_words > 0)
    sizes = np.repeat(np.minimum(n_words, size), n_windows)
    return (
        concat_ranges(words.offsets[:-1], n_windows),
        sizes,
        counts_to_offsets(n_windows),
    )


def shingle_sets(words: TokenizedTexts, size: int) -> Multisets:
    """Return the distinct shingle hashes of each text."""
    starts, sizes, offsets = sliding_windows(words, size)
    return build_multisets(mix64(NgramHasher(words.hashes).at(starts, sizes)), offsets)


def compute_set_digests(sets: Multisets) -> np.ndarray:
    """Fingerprint each set with a pair of 64-bit sums."""
    digests = np.zeros((len(sets.offsets) - 1, 2), np.uint64)
    non_empty = np.flatnonzero(np.diff(sets.offsets))
    for column, values in enumerate((sets.values, mix64(sets.values))):
        digests[non_empty, column] = np.add.reduceat(values, sets.offsets[non_empty])
    return digests


def compute_minhashes(sets: Multisets, n_permutations: int) -> np.ndarray:
    """Compute each set's MinHash signature as a row of ``n_permutations`` 32-bit integers.

    Two signatures match in a column with probability equal to the sets' Jaccard similarity.
    """
    signatures = np.zeros((len(sets.offsets) - 1, n_permutations), np.uint32)
    non_empty = np.flatnonzero(np.diff(sets.offsets))
    starts = sets.offsets[non_empty]
    values = sets.values.astype(np.uint32) | 1
    permuted = np.empty_like(values)
    for column, multiplier in enumerate(
        generate_seeds(n_permutations).astype(np.uint32) | 1
    ):
        np.multiply(values, multiplier, out=permuted)
        signatures[non_empty, column] = np.minimum.reduceat(permuted, starts)
    return signatures >> 1
