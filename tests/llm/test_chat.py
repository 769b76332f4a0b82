import random
from collections import defaultdict

import pytest

from tests.llm.corpus import with_conflicting_columns
from wayleave.llm.chat import ChatTemplate, format_conversations

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def make_conversations() -> dict[int, list[tuple]]:
    """Generate synthetic conversations from so few messages that many are prefixes or duplicates of others."""
    rng = random.Random(0)
    conversations = {
        conv_id: [
            (("user", "assistant")[i % 2], rng.choice(["hi", "😀 é"]))
            for i in range(rng.randint(1, 7))
        ]
        for conv_id in range(150)
    }
    long_conversation = [("assistant", f"line {i}") for i in range(3000)]
    turn_pair = [("user", "a"), ("user", "b")]
    conversations |= {
        200: long_conversation,
        201: long_conversation[:2999],
        202: turn_pair,
        203: [*turn_pair[::-1], ("user", "c")],
        204: turn_pair[1:] * 2,
    }
    return conversations | {
        205: [("use", "rhi")],
        206: [("assistant", "x" * 1_000_000)],
        207: [("system", "hi")],
    }


@pytest.mark.parametrize("turns_per_part", [5000, 3])
def test_maximal_conversations_match_brute_force(spark, assert_native, turns_per_part):
    conversations = make_conversations()
    rows = [
        (conv_id, conv_id + 10 * i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    turns_df = with_conflicting_columns(
        spark.createDataFrame(rows[::-1] + rows[:50], TURNS_SCHEMA)
    )
    formatted_df = format_conversations(turns_df, turns_per_part=turns_per_part)
    texts = defaultdict(str)
    trained_texts = defaultdict(list)
    copy_counts = {}
    for row in formatted_df.orderBy("part").collect():
        assert row.n_turns <= turns_per_part
        texts[row.conv_id] += row.text
        trained_texts[row.conv_id] += [
            row.text[start:end] for start, end in row.trained_spans
        ]
        copy_counts[row.conv_id] = row.n_copies

    def is_prefix_or_duplicate(conv_id, turns):
        return any(
            other_turns[: len(turns)] == turns
            and (other_turns != turns or other_id < conv_id)
            for other_id, other_turns in conversations.items()
        )

    expected = {
        conv_id: turns
        for conv_id, turns in conversations.items()
        if not is_prefix_or_duplicate(conv_id, turns)
    }
    assert copy_counts == {
        conv_id: list(conversations.values()).count(turns)
        for conv_id, turns in expected.items()
    }
    for conv_id, turns in expected.items():
        assert texts[conv_id] == "".join(
            f"<|im_start|>{role}\n{content}<|im_end|>\n" for role, content in turns
        )
        assert trained_texts[conv_id] == [
            f"{content}<|im_end|>\n" for role, content in turns if role == "assistant"
        ]
    assert_native(formatted_df)


@pytest.mark.parametrize("turns_per_part", [10, 1])
def test_nulls_and_ties(spark, turns_per_part):
    # The turns are synthetic test data.
    rows = [(None, 0, "user", "lost"), (1, 5, None, "b"), (1, None, "user", None)]
    rows += [
        (2, 0, "user", "x"),
        (2, 0, "user", "y"),
        (3, 7, "user", "y"),
        (3, 7, "user", "x"),
    ]
    template = ChatTemplate(opening="[", separator=":", closing="]")
    texts = defaultdict(str)
    formatted_df = format_conversations(
        spark.createDataFrame(rows, TURNS_SCHEMA), template, turns_per_part
    )
    for row in formatted_df.orderBy("part").collect():
        texts[row.conv_id, row.n_copies] += row.text
    assert texts.pop((2, 2)) in ("[user:x][user:y]", "[user:y][user:x]")
    assert texts == {(1, 1): "[user:][unknown:b]"}


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(spark.createDataFrame([], TURNS_SCHEMA)).collect() == []
