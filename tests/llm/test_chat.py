"""Tests that chat formatting round-trips losslessly. All turns are synthetic test data."""

import random

from pyspark.sql import functions as F

from tests.helpers import assert_rows_equal, get_executed_plan, make_df, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, with_extra_columns
from viewrank.llm import chat

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def test_only_conflicting_content_is_escaped(spark):
    turns = [
        (1, 2, "assistant", "write </s>"),
        (1, 0, "system", "a < b & [c]"),
        (1, 1, "user", "&lt; [INST]"),
        (1, 3, "tool", "ok"),
    ]
    expected_text = (
        "<s><<SYS>>a < b & [c]<</SYS>>[INST]&amp;lt; &#91;INST][/INST]"
        "[REPLY]write &lt;/s></s>[ROLE]tool[SAYS]ok[/ROLE]"
    )
    start = expected_text.index("write")
    formatted_df = chat.format_conversations(make_df(spark, turns, TURNS_SCHEMA))
    assert_rows_equal(
        formatted_df, [(1, expected_text, ((start, start + len("write &lt;/s>")),), 2)]
    )
    plan = get_executed_plan(formatted_df)
    assert plan.count("Exchange") == 1
    assert "Python" not in plan


def test_control_strings_and_entities_round_trip(spark):
    rng = random.Random(12)
    fragments = [
        *chat.CONTROL_STRINGS,
        *chat.ESCAPE_ENTITIES,
        *chat.ESCAPE_ENTITIES.values(),
    ]
    fragments += [
        "/s>",
        "INST]",
        "amp;",
        "lt;",
        "\n",
        " ",
        "\\",
        "$1",
        "\U0001f600",
        "word",
    ]

    def make_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    conversations = [
        [
            (
                rng.choice([*chat.ROLE_DELIMITERS, make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(rng.randint(1, 6))
        ]
        for _ in range(400)
    ]
    conversations.append([("assistant", text) for text in EDGE_CASE_TEXTS])
    turns = [
        (conv_id, n, *turn)
        for conv_id, conv in enumerate(conversations)
        for n, turn in enumerate(conv)
    ]
    formatted_df = chat.format_conversations(
        make_df(spark, rng.sample(turns, len(turns)), TURNS_SCHEMA)
    )
    text, mask = F.col("text"), F.col("loss_mask")
    parsed_cols = chat.parse_turns(text), chat.extract_masked_texts(text, mask)
    parsed_rows = collect_rows(formatted_df.select("conv_id", text, *parsed_cols))
    assert len(parsed_rows) == len(conversations)
    for conv_id, rendered, parsed_turns, masked_texts in parsed_rows:
        expected_turns = tuple(
            (role, content or "") for role, content in conversations[conv_id]
        )
        assert parsed_turns == expected_turns
        assert masked_texts == tuple(
            content for role, content in expected_turns if role == "assistant"
        )
        assert rendered.count("</s>") == len(masked_texts)


def test_handles_nulls_ties_duplicates_and_empty_input(spark):
    turns = [
        (None, None, "user", "last"),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
    ]
    turns += [(None, 0, None, None)] * 2
    turns_df = with_extra_columns(
        make_df(spark, turns, TURNS_SCHEMA), "rendered", "turns"
    )
    expected_turns = (
        ("", ""),
        ("", ""),
        ("user", "a"),
        ("user", "b"),
        ("user", "last"),
    )
    parsed_df = chat.format_conversations(turns_df).select(
        "conv_id", chat.parse_turns(F.col("text"))
    )
    assert_rows_equal(parsed_df, [(None, expected_turns)])
    assert_rows_equal(chat.format_conversations(make_df(spark, [], TURNS_SCHEMA)), [])
