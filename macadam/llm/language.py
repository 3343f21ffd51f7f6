"""Language identification with bit-sliced Bloom filters of byte n-grams.

Each language has a Bloom filter of its typical n-grams. The filters are stored slot by slot, one
bit per language, so a few lookups return a bit mask of all languages that contain an n-gram.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bit_or,
    call_function,
    col,
    count,
    desc,
    explode,
    get,
    greatest,
    lit,
    make_valid_utf8,
    shiftright,
)

from macadam.llm.arrays import mix64, counts_to_offsets, offsets_to_parent_indices
from macadam.llm.frames import (
    to_utf8_bytes,
    map_texts,
    iter_chunks,
    broadcast_model,
    get_unused_column_name,
)
from macadam.llm.steps import stored
from macadam.llm.words import build_translation_table, sliding_uint64_view

UNDETERMINED = "und"
# With at most 2^21 slots, this caps the filters at 64 MiB.
MAX_LANGUAGES = 256

_LETTER_ALPHABET = build_translation_table(
    code for code in range(128) if not chr(code).isalpha()
)
_NUM_PROBES = 3
_PROBE_BITS = 21
_SLOTS_PER_NGRAM = 8
_MAX_PENDING_COUNTS = 1 << 20
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1


@dataclass(frozen=True)
class LanguageBloomFilters:
    """Bloom filters for ``languages``, ordered most frequent first.

    Each byte ``planes[p, slot]`` packs the bits of eight languages.
    """

    languages: tuple[str, ...]
    gram_bytes: int
    planes: np.ndarray
    false_positive_rates: np.ndarray

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and ``score``, the fraction of the text's n-grams in that language.

        The score is corrected for the filter's false positive rate. Ties go to the language with
        more training text. Null texts and texts without letters get ``und`` and 0, as do all texts
        if the model is empty. Each text is scored in full, independently of other rows. Empty
        input returns an empty DataFrame.
        """
        get_model = broadcast_model(docs.sparkSession, self)
        prediction_col = get_unused_column_name(docs, "guess")
        prediction = map_texts(
            lambda texts: get_model()._guess(texts),
            "lang_pred string, score double",
            make_valid_utf8("text"),
        )
        fields = {name: col(prediction_col)[name] for name in ("lang_pred", "score")}
        return (
            docs.withColumn(prediction_col, prediction)
            .withColumns(fields)
            .drop(prediction_col)
        )

    def _guess(self, texts: pa.Array) -> pa.StructArray:
        best_index = np.full(len(texts), len(self.languages))
        score = np.zeros(len(texts))
        if self.languages:
            has_letter = np.array(
                pc.match_substring_regex(texts, r"\pL").fill_null(False)
            )
            lang_scores = self._shares(texts)[has_letter].clip(0, 1)
            best_index[has_letter], score[has_letter] = lang_scores.argmax(
                axis=1
            ), lang_scores.max(axis=1)
        labels = pa.array([*self.languages, UNDETERMINED]).take(best_index)
        return pa.StructArray.from_arrays(
            [labels, pa.array(score)], ["lang_pred", "score"]
        )

    def _shares(self, texts: pa.Array) -> np.ndarray:
        ngrams, offsets = _extract_ngrams(texts, self.gram_bytes)
        hashes = mix64(ngrams).view(np.int64)
        slot_mask = self.planes.shape[1] - 1
        probes = [
            (hashes >> (probe * _PROBE_BITS)) & slot_mask
            for probe in range(_NUM_PROBES)
        ]
        bin_offsets = offsets_to_parent_indices(offsets) * 256
        counts = []
        for plane in self.planes:
            masks = np.bitwise_and.reduce([plane.take(slots) for slots in probes])
            mask_counts = np.bincount(
                bin_offsets + masks, minlength=256 * len(texts)
            ).reshape(-1, 256)
            counts.append(mask_counts @ _BYTE_TO_BITS)
        hits = np.hstack(counts)[:, : len(self.languages)]
        hit_rates = hits / np.maximum(np.diff(offsets), 1)[:, None]
        return (hit_rates - self.false_positive_rates) / (1 - self.false_positive_rates)


def fit_language_filters(
    docs: DataFrame,
    gram_bytes: int = 4,
    min_share: float = 1e-6,
    min_ratio_to_max: float = 0.5,
) -> LanguageBloomFilters:
    """Fit one Bloom filter per language from the ``text`` and ``lang`` columns of all ``docs``.

    An n-gram is added to a language's filter if its relative frequency in that language is at
    least ``min_share`` and at least ``min_ratio_to_max`` times its highest relative frequency in
    any language. The second condition excludes quoted foreign text. Rows without a language or
    without letters are ignored.
    """
    if not 1 <= gram_bytes <= 8:
        raise ValueError("an n-gram has 1 to 8 bytes")
    lang = col("lang").cast("string")
    text = make_valid_utf8("text").alias("text")
    labelled = docs.select(lang, text).filter(lang.isNotNull())
    counts = labelled.mapInArrow(
        partial(_count_ngrams, gram_bytes), "lang string, gram bigint, n bigint"
    )
    counts = stored(counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")), "grams")

    totals = counts.groupBy("lang").agg(
        F.sum("n").alias("total"), count("*").alias("kinds")
    )
    totals = totals.orderBy(desc("total"), "lang").take(MAX_LANGUAGES + 1)
    if len(totals) > MAX_LANGUAGES:
        raise ValueError(f"there are more than {MAX_LANGUAGES} languages")
    if not totals:
        return LanguageBloomFilters(
            (), gram_bytes, np.zeros((0, 1), np.uint8), np.zeros(0)
        )
    languages = [row.lang for row in totals]
    max_ngrams = min(max(row.kinds for row in totals), 1 / min_share)
    n_slots = 1 << min(math.ceil(math.log2(max_ngrams * _SLOTS_PER_NGRAM)), _PROBE_BITS)

    lang_index = (array_position(lit(languages), col("lang")) - 1).cast("int")
    frequency = col("n") / get(lit([float(row.total) for row in totals]), lang_index)
    min_frequency = greatest(
        lit(min_share),
        min_ratio_to_max * F.max(frequency).over(Window.partitionBy("gram")),
    )
    slots = [
        shiftright("gram", n * _PROBE_BITS).bitwiseAND(n_slots - 1)
        for n in range(_NUM_PROBES)
    ]
    bit_index = (shiftright(lang_index, 3) * n_slots + col("slot")) * 8 + lang_index % 8
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), (bit_index % 64).cast("int")
    )
    bitset_words = (
        counts.withColumn("needed", min_frequency)
        .filter(frequency >= col("needed"))
        .select("lang", explode(array(*slots)).alias("slot"))
        .groupBy(shiftright(bit_index, 6).alias("word"))
        .agg(bit_or(bit_mask).alias("bits"))
        .toArrow()
    )
    planes = np.zeros((math.ceil(len(languages) / 8), n_slots), np.uint8)
    planes.ravel().view("<i8")[bitset_words["word"].to_numpy()] = bitset_words[
        "bits"
    ].to_numpy()
    fill_ratios = np.array(
        [(planes[n // 8] >> n % 8 & 1).mean() for n in range(len(languages))]
    )
    return LanguageBloomFilters(
        tuple(languages), gram_bytes, planes, fill_ratios**_NUM_PROBES
    )


def _extract_ngrams(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all lowercased ``size``-byte n-grams that overlap a word, and each text's offset."""
    lowercased = to_utf8_bytes(pc.utf8_lower(texts))
    padding = b" " * (size - 1)
    data = padding.join([b"", *lowercased, b" " * 8]).translate(_LETTER_ALPHABET)
    ngrams = sliding_uint64_view(data) & np.uint64((1 << 8 * size) - 1)
    positions = np.flatnonzero(ngrams != int.from_bytes(b" " * size, "little"))
    byte_offsets = counts_to_offsets([len(text) + len(padding) for text in lowercased])
    return ngrams[positions], np.searchsorted(positions, byte_offsets)


def _count_ngrams(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count n-grams per language, flushing partial counts whenever the buffer exceeds its limit."""
    pending, n_pending = defaultdict(list), 0
    for chunk in iter_chunks(batches):
        for lang in pc.unique(chunk["lang"]):
            ngrams, _ = _extract_ngrams(
                chunk["text"].filter(pc.equal(chunk["lang"], lang)), size
            )
            unique_ngrams, counts = np.unique(ngrams, return_counts=True)
            pending[lang.as_py()].append((unique_ngrams, counts))
            n_pending += len(unique_ngrams)
        if n_pending > _MAX_PENDING_COUNTS:
            yield from map(_merge_counts, pending, pending.values())
            pending, n_pending = defaultdict(list), 0
    yield from map(_merge_counts, pending, pending.values())


def _merge_counts(
    lang: str, parts: list[tuple[np.ndarray, np.ndarray]]
) -> pa.RecordBatch:
    ngrams, counts = map(np.concatenate, zip(*parts))
    unique_ngrams, inverse = np.unique(ngrams, return_inverse=True)
    columns = {
        "lang": pa.repeat(lang, len(unique_ngrams)),
        "gram": mix64(unique_ngrams).view(np.int64),
        "n": np.bincount(inverse, counts).astype(np.int64),
    }
    return pa.record_batch(columns)
