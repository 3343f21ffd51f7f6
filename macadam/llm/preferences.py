"""Build preference pairs: a prompt plus chosen and rejected completions with loss masks."""

import os
from base64 import b64decode
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    arrow_udf,
    coalesce,
    collect_set,
    concat,
    floor,
    greatest,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)
from tiktoken import Encoding

from macadam.llm.frames import join_annotations, broadcast_model
from macadam.llm.steps import stored

SIDES = ("chosen", "rejected")
# Aggregate conversations in segments of this many turn numbers so a long one can't overload a task.
SEGMENT_TURNS = 1024
# Pre-tokenization regex for GPT-2-style byte-level BPE vocabularies.
BYTE_BPE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_PARTS = ("prompt", *SIDES)
_ENCODE_BATCH_SIZE = 64
_TOKENS_SCHEMA = """prompt_ids array<int>, chosen_ids array<int>, chosen_mask array<boolean>,
    rejected_ids array<int>, rejected_mask array<boolean>"""


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as ``start``, role, newline, text, ``end``, newline.

    The loss mask covers the text and ``end`` token of turns whose role is ``trained_role``.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    trained_role: str = "assistant"

    def render(self, turns: Column) -> Column:
        def render_turn(turn: Column) -> Column:
            header = concat(lit(self.start), turn["role"], lit("\n"))
            return concat(header, turn["text"], lit(f"{self.end}\n"))

        return array_join(transform(turns, render_turn), "")


def default_tokenizer_file() -> str:
    """Return the path of the byte-level BPE vocabulary under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def union_sides(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Union chosen and rejected turns, adding the ``side`` column for ``format_preferences``."""
    chosen, rejected = (
        turns.select("conv_id", lit(side).alias("side"), "turn", "role", "text")
        for side, turns in zip(SIDES, (chosen, rejected))
    )
    return chosen.union(rejected)


def format_preferences(
    turns: DataFrame,
    tokenizer_file: str | None = None,
    pattern: str = BYTE_BPE_PATTERN,
    template: ChatTemplate = ChatTemplate(),
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Build preference pairs from ``turns`` (``conv_id``, ``side``, ``turn``, ``role``, ``text``).

    ``side`` is ``chosen`` or ``rejected``, and both sides must use the same turn numbering. Their
    longest common prefix of turns becomes the prompt, and each side's remaining turns become its
    completion. Each conversation produces a row with:

    - ``conv_id``, ``segment`` and ``n_prompt_turns``;
    - the rendered ``prompt``, ``chosen`` and ``rejected``;
    - ``prompt_ids``, ``chosen_ids`` and ``rejected_ids``, tokenized with a ``tiktoken`` rank file
      and its split ``pattern``. The start and end special tokens get the next unused ids, and
      literal occurrences of them in the input are encoded as ordinary text;
    - ``chosen_mask`` and ``rejected_mask``, which are true for tokens included in the loss.

    Turns numbered ``segment_turns`` or higher go into additional rows. Concatenate the rows in
    ``segment`` order to reconstruct the full conversation.

    Turns are sorted by number (nulls first), role and text, and exact duplicates are dropped.
    A null role or text is treated as empty, and null is a valid conversation id. If the sides are
    identical, all turns go into the prompt. If a side is missing, its completion and the prompt
    are empty. Turns with an unknown or null side are ignored. Empty input produces empty output.
    """
    vocabulary = Path(tokenizer_file or default_tokenizer_file()).read_bytes()
    pairs = _split_at_divergence(_build_segments(turns, segment_turns))
    get_vocabulary = broadcast_model(turns.sparkSession, vocabulary)

    def tokenize(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        return _encode(get_vocabulary(), pattern, template, batches)

    return pairs.withColumn(
        "tokens", arrow_udf(tokenize, _TOKENS_SCHEMA)(*_PARTS)
    ).select(
        "conv_id",
        "segment",
        size("prompt").alias("n_prompt_turns"),
        *(template.render(F.col(part)).alias(part) for part in _PARTS),
        "tokens.*",
    )


def _build_segments(turns: DataFrame, segment_turns: int) -> DataFrame:
    """Collect each side's sorted turns per segment and find where the sides diverge.

    ``fork`` is the 1-based position of the first differing turn, or 0 if there is none. Sides
    read by the same task are shuffled as a single row, so their shared turns compress well.
    """
    content_cols = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    turn_struct = struct(F.col("turn").cast("bigint").alias("number"), *content_cols)
    segment = floor(greatest("turn", lit(0)) / segment_turns).alias("segment")

    def collect_sorted_turns(side: str) -> Column:
        sorted_turns = sort_array(collect_set(when(F.col("side") == side, turn_struct)))
        return transform(sorted_turns, lambda turn: turn.dropFields("number")).alias(
            side
        )

    valid_turns = turns.filter(F.col("side").isin(*SIDES))
    segments = valid_turns.groupBy("conv_id", segment).agg(
        *map(collect_sorted_turns, SIDES)
    )
    turn_matches = zip_with(
        *SIDES, lambda chosen, rejected: chosen.eqNullSafe(rejected)
    )
    return stored(
        segments.withColumn("fork", array_position(turn_matches, False)), "segments"
    )


def _split_at_divergence(segments: DataFrame) -> DataFrame:
    """Split segments into prompt and completions at the conversation's first differing turn."""
    segment, fork = F.col("segment"), F.col("fork")
    segment_bounds = segments.groupBy("conv_id").agg(
        F.min(when(fork > 0, segment)).alias("forked_in"), F.max(segment).alias("last")
    )
    early_forks = stored(
        segment_bounds.filter(F.col("forked_in") < F.col("last")), "forks"
    )
    n_shared = (
        when(segment > F.col("forked_in"), 0)
        .when(fork > 0, fork - 1)
        .otherwise(size("chosen"))
    ).cast("int")
    return join_annotations(
        segments, {"conv_id": F.col("conv_id")}, early_forks
    ).select(
        "conv_id",
        "segment",
        F.slice("chosen", 1, n_shared).alias("prompt"),
        *(F.slice(side, n_shared + 1, size(side)).alias(side) for side in SIDES),
    )


def _encode(
    vocabulary: bytes,
    pattern: str,
    template: ChatTemplate,
    batches: Iterator[tuple[pa.Array, ...]],
) -> Iterator[pa.StructArray]:
    """Tokenize per turn, so prompt and completion ids concatenate to the full conversation."""
    entries = vocabulary.split()
    ranks = dict(zip(map(b64decode, entries[::2]), map(int, entries[1::2])))
    encoding = Encoding(
        "chat", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    encode = encoding.encode_ordinary
    start_id = encoding.n_vocab
    end_id = encoding.n_vocab + 1
    newline = encode("\n")

    def encode_turns(turns: list[dict[str, str]]) -> tuple[list[int], list[bool]]:
        ids, mask = [], []
        for turn in turns:
            header = [start_id, *encode(turn["role"]), *newline]
            body = [*encode(turn["text"]), end_id]
            ids += header + body + newline
            is_trained_role = turn["role"] == template.trained_role
            mask += (
                [False] * len(header)
                + [is_trained_role] * len(body)
                + [False] * len(newline)
            )
        return ids, mask

    ids_type = pa.list_(pa.int32())
    mask_type = pa.list_(pa.bool_())
    fields = {"prompt_ids": ids_type}
    for side in SIDES:
        fields |= {f"{side}_ids": ids_type, f"{side}_mask": mask_type}

    def encode_rows(prompts: list, chosen: list, rejected: list) -> pa.StructArray:
        rows = zip(
            map(encode_turns, prompts),
            map(encode_turns, chosen),
            map(encode_turns, rejected),
        )
        return pa.array([(p[0], *c, *r) for p, c, r in rows], pa.struct(fields))

    for columns in batches:
        offsets = range(0, len(columns[0]), _ENCODE_BATCH_SIZE)
        chunks = (
            [col.slice(i, _ENCODE_BATCH_SIZE).to_pylist() for col in columns]
            for i in offsets
        )
        yield pa.concat_arrays([encode_rows(*chunk) for chunk in chunks])
