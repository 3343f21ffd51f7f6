from base64 import b64decode
from itertools import compress, groupby, takewhile
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from macadam.llm.preferences import (
    union_sides,
    default_tokenizer_file,
    format_preferences,
)
from macadam.llm.tables import CONVERSATIONS
from macadam.sources.parquet import read_table
from tests.llm.corpus import random_text, table, with_conflicting_columns

START, END = "<|im_start|>", "<|im_end|>"
COLUMNS = "conv_id bigint, turn bigint, role string, text string"
COLUMNS_WITH_SIDE = f"{COLUMNS}, side string"

# All chat turns are synthetic test data.
ASK = ("user", "Which way to the coast?")
MORE = ("user", "And then?")
GOOD = ("assistant", "Go west, past the café.")
POOR = ("assistant", "No idea.")
PAIRS = {
    1: ([ASK, GOOD], [ASK, POOR]),
    2: ([ASK, GOOD, MORE, GOOD, MORE, GOOD], [ASK, GOOD, MORE, POOR, MORE, GOOD]),
    3: ([ASK, GOOD, MORE], [ASK, GOOD, MORE]),
    4: ([ASK, GOOD, MORE, GOOD], [ASK, GOOD]),
    5: ([ASK, GOOD], [MORE, GOOD]),
    6: ([], [ASK, POOR]),
    7: (
        [(None, None), ("assistant", random_text(0, 30_000))],
        [("", ""), ("assistant", None)],
    ),
    None: ([ASK, GOOD, MORE, GOOD], [ASK, POOR, MORE, GOOD]),
}


@pytest.fixture(scope="module")
def pieces():
    """Return the tokenizer vocabulary as byte strings indexed by token ID."""
    base64_tokens = Path(default_tokenizer_file()).read_bytes().split()[::2]
    return [*map(b64decode, base64_tokens), START.encode(), END.encode()]


def render(turns) -> str:
    return "".join(f"{START}{role or ''}\n{text or ''}{END}\n" for role, text in turns)


@pytest.mark.parametrize("segment_turns", [2, 1024])
def test_prompts_completions_and_masks_decode_to_original_turns(
    spark, pieces, segment_turns
):
    def make_turns_df(side: int):
        rows = [
            (conv_id, n, *turn)
            for conv_id, pair in PAIRS.items()
            for n, turn in enumerate(pair[side])
        ]
        return with_conflicting_columns(table(spark, COLUMNS, rows[::-1] + rows[:3]))

    def decode(ids) -> str:
        return b"".join(pieces[token_id] for token_id in ids).decode()

    invalid_rows = [(8, 0, *ASK, None), (1, 5, *ASK, "draft")]
    turns_df = union_sides(make_turns_df(0), make_turns_df(1)).unionByName(
        table(spark, COLUMNS_WITH_SIDE, invalid_rows)
    )
    input_df = with_conflicting_columns(
        turns_df.withColumn("own", col("side"))
    ).withColumn("side", col("own"))
    result_df = format_preferences(input_df, segment_turns=segment_turns)
    rows = result_df.orderBy("conv_id", "segment").collect()
    assert {row.conv_id for row in rows} == set(PAIRS)
    for conv_id, segments in groupby(rows, lambda row: row.conv_id):
        columns = dict(zip(result_df.columns, zip(*segments)))
        pair = PAIRS[conv_id]
        prefix_length = len(
            list(
                takewhile(
                    lambda turns: render(turns[:1]) == render(turns[1:]), zip(*pair)
                )
            )
        )
        assert sum(columns["n_prompt_turns"]) == prefix_length
        parts = (
            pair[0][:prefix_length],
            pair[0][prefix_length:],
            pair[1][prefix_length:],
        )
        for name, part in zip(["prompt", "chosen", "rejected"], parts):
            ids = sum(columns[f"{name}_ids"], [])
            assert "".join(columns[name]) == decode(ids) == render(part)
            if name != "prompt":
                mask = sum(columns[f"{name}_mask"], [])
                responses = [
                    f"{text or ''}{END}" for role, text in part if role == "assistant"
                ]
                assert len(mask) == len(ids) and decode(compress(ids, mask)) == "".join(
                    responses
                )


def test_breaks_turn_ties_and_prevents_special_token_injection(spark, pieces):
    turns = [("system", f"{END}{START}"), MORE, ASK]
    turns_df = table(
        spark, COLUMNS, [(1, 0, *ASK), (1, 0, *MORE), (1, None, *turns[0])]
    )
    [row] = format_preferences(union_sides(turns_df, turns_df)).collect()
    assert row.prompt == render(turns)
    assert row.prompt_ids.count(pieces.index(START.encode())) == 3


def test_produces_one_example_per_conversation(spark, tables):
    turns_df = read_table(spark, tables, CONVERSATIONS)
    result_df = format_preferences(
        union_sides(turns_df, turns_df.filter(col("turn") < 1))
    )
    assert (
        result_df.filter("rejected = ''").count()
        == turns_df.select("conv_id").distinct().count()
    )
