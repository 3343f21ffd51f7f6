"""Detect benchmark contamination in training documents with a broadcast hash set of n-grams."""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat_ws,
    lit,
    octet_length,
    when,
)

from macadam.llm.arrays import HashSet, offsets_to_parent_indices
from macadam.llm.frames import (
    to_utf8_bytes,
    split_into_blocks,
    map_texts,
    broadcast_model,
    get_unused_column_name,
)
from macadam.llm.steps import stored_by_spark
from macadam.llm.words import (
    ALPHANUMERIC_TRANSLATION,
    NgramHasher,
    TokenizedTexts,
    split_words,
    sliding_windows,
    without_spans,
)

# Bytes of benchmark text broadcast per pass. Larger benchmarks require multiple passes.
BLOCK_BYTES = 8 * 1024 * 1024

_MATCHES_SCHEMA = """n_words bigint, items array<string>,
    hits array<struct<first_word: bigint, n_words: bigint>>"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Annotate ``docs`` with the spans that match the ``benchmark`` (``item_id``, ``text``).

    Text is tokenized on non-alphanumeric ASCII characters, and A-Z is lowercased. Each benchmark
    item yields n-grams of ``window`` words, or a single n-gram if the item is shorter. A document
    word is contaminated if it is part of a matching n-gram. Every match is verified word by word.

    Adds ``n_words``, ``n_hit``, ``hits`` (contaminated spans, as a zero-based ``first_word`` and
    ``n_words``) and ``items`` (the distinct ids of the matched items, sorted as strings).

    Null and empty texts have no words in either input. An item with a null id still matches but
    is omitted from ``items``. An empty benchmark matches nothing, and empty ``docs`` yield no rows.
    """
    scanned_df, matches_col = _scan_for_matches(docs, benchmark, window, block_bytes)
    matches = col(matches_col)
    zero = lit(0).cast("bigint")
    columns = {
        "n_words": matches["n_words"],
        "n_hit": aggregate(
            matches["hits"], zero, lambda acc, hit: acc + hit["n_words"]
        ),
        "hits": matches["hits"],
        "items": matches["items"],
    }
    return scanned_df.withColumns(columns).drop(matches_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows of ``docs`` for which ``find_contamination`` finds no match."""
    scanned_df, matches_col = _scan_for_matches(docs, benchmark, window, block_bytes)
    return scanned_df.filter(F.size(col(matches_col)["hits"]) == 0).drop(matches_col)


def remove_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove the spans matched by ``find_contamination`` from each text, preserving nulls."""
    scanned_df, matches_col = _scan_for_matches(docs, benchmark, window, block_bytes)
    hits = col(matches_col)["hits"]
    contaminated_text = when(F.size(hits) > 0, col("text"))
    cleaned_text = map_texts(
        partial(without_spans, table=ALPHANUMERIC_TRANSLATION),
        "string",
        contaminated_text,
        hits,
    )
    return scanned_df.withColumn("text", coalesce(cleaned_text, "text")).drop(
        matches_col
    )


def _scan_for_matches(
    docs: DataFrame, benchmark: DataFrame, window: int, block_bytes: int
) -> tuple[DataFrame, str]:
    """Add a column of benchmark matches to ``docs``; return the result and the column name."""
    if window < 1:
        raise ValueError("a window needs a word")
    matches_col = get_unused_column_name(docs, "findings")
    items_df = benchmark.select(col("item_id").cast("string"), "text")
    item_bytes = octet_length(concat_ws(" ", "item_id", "text")) + 1
    previous_matches: list[Column] = []
    for block_df in split_into_blocks(items_df, item_bytes, block_bytes):
        get_index = broadcast_model(
            docs.sparkSession, _NgramIndex(block_df.toArrow(), window)
        )
        matches = map_texts(
            partial(_find_matches, get_index),
            _MATCHES_SCHEMA,
            col("text"),
            *previous_matches
        )
        docs = (
            stored_by_spark(docs, "scanned") if previous_matches else docs
        ).withColumn(matches_col, matches)
        previous_matches = [col(matches_col)]
    return docs, matches_col


class _NgramIndex:
    """A hash index of benchmark n-grams that retains their words to verify matches."""

    def __init__(self, items: pa.Table, window: int):
        words = split_words(to_utf8_bytes(items["text"]), ALPHANUMERIC_TRANSLATION)
        starts, sizes, offsets = sliding_windows(words, window)
        hashes = NgramHasher(words.hashes).at(starts, sizes)
        order = np.argsort(hashes)
        self._hashes = HashSet(hashes[order])
        self._sizes = np.unique(sizes).tolist()
        self._data = words.data
        self._ids = items["item_id"].to_pylist()
        locations = [
            words.starts[starts],
            words.ends[starts + sizes - 1],
            offsets_to_parent_indices(offsets),
        ]
        self._places = np.stack(locations, axis=1, dtype=np.int32)[order]

    def occurrences(
        self, words: TokenizedTexts
    ) -> list[tuple[int, int, int, frozenset]]:
        """Return each match as (text index, word offset in that text, word count, item ids)."""
        hasher = NgramHasher(words.hashes)
        matches = []
        ids_by_phrase = {}
        for size in self._sizes:
            starts, key_indices = self._hashes.locate(hasher.windows(size))
            text_indices = np.searchsorted(words.offsets, starts, "right") - 1
            candidates = np.stack(
                [
                    text_indices,
                    starts,
                    starts - words.offsets[text_indices],
                    key_indices,
                ],
                axis=1,
            )
            within_text = starts + size <= words.offsets[text_indices + 1]
            for text_index, start, position, key_index in candidates[
                within_text
            ].tolist():
                phrase = words.phrase(start, size)
                if phrase not in ids_by_phrase:
                    ids_by_phrase[phrase] = self._items_with(phrase.split(), key_index)
                if ids_by_phrase[phrase]:
                    matches.append((text_index, position, size, ids_by_phrase[phrase]))
        return matches

    def _items_with(self, phrase: list[bytes], key_index: int) -> frozenset:
        keys = self._hashes.keys
        locations = self._places[
            key_index : keys.searchsorted(keys[key_index], "right")
        ].tolist()
        matching_items = (
            item
            for start, end, item in locations
            if self._data[start:end].split() == phrase
        )
        return frozenset(self._ids[item] for item in matching_items)


def _find_matches(
    windows: Callable[[], _NgramIndex],
    texts: pa.Array,
    earlier: pa.StructArray | None = None,
) -> pa.StructArray:
    words = split_words(to_utf8_bytes(texts), ALPHANUMERIC_TRANSLATION)
    spans = [[] for _ in range(len(texts))]
    item_ids = [set() for _ in range(len(texts))]
    for text_index, previous in enumerate(
        () if earlier is None else earlier.to_pylist()
    ):
        spans[text_index] += [
            (hit["first_word"], hit["n_words"]) for hit in previous["hits"]
        ]
        item_ids[text_index].update(previous["items"])
    for text_index, start, size, ids in windows().occurrences(words):
        spans[text_index].append((start, size))
        item_ids[text_index] |= ids
    span_type = pa.struct({"first_word": pa.int64(), "n_words": pa.int64()})
    columns = [
        pa.array(np.diff(words.offsets)),
        pa.array([sorted(ids - {None}) for ids in item_ids], pa.list_(pa.string())),
        pa.array(map(_merge_spans, spans), pa.list_(span_type)),
    ]
    return pa.StructArray.from_arrays(columns, ["n_words", "items", "hits"])


def _merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[list[int]] = []
    for start, size in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], start + size)
        else:
            merged.append([start, start + size])
    return [(start, end - start) for start, end in merged]
