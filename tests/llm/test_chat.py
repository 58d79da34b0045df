"""All chat turns here are made up for the tests."""

import hashlib
import random
from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from riskloom.llm.chat import (
    INSTRUCTION_TEMPLATE,
    ChatTemplate,
    Role,
    assemble_examples,
    format_turns,
    parse_turns,
)
from riskloom.llm.queries import conversation_digests
from riskloom.sizing import create_small_dataframe
from tests.llm.corpus import collect_by_id, get_physical_plan, with_extra_columns


def turns(spark, rows):
    df = create_small_dataframe(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )
    return with_extra_columns(df, "part", "state", "position", "segments")


def test_loss_mask_covers_only_assistant_replies(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hi"),
        (1, 2, "assistant", "Hello"),
    ]
    (example,) = assemble_examples(format_turns(turns(spark, rows))).collect()
    assert example.text == "<s>[SYS]Be brief.[/SYS][INST]Hi[/INST][REPLY]Hello</s>"
    assert [segment.text for segment in example.segments if segment.loss] == ["Hello"]
    assert (example.n_turns, example.in_order, example.complete) == (3, True, True)


@pytest.mark.parametrize("turns_per_part", [3, 1024])
def test_role_state_machine_matches_reference_across_parts(spark, turns_per_part):
    rng = random.Random(1)
    roles = INSTRUCTION_TEMPLATE.roles
    rows, expected = [], {}
    for conv_id in range(30):
        prev_role = None
        for position, turn in enumerate(
            sorted(rng.sample(range(-5, 25), rng.randint(1, 12)))
        ):
            role = rng.choice([*roles, "user", "assistant", "narrator"])
            is_valid_start = position == 0 and role in roles and roles[role].may_start
            expected[conv_id, position] = (
                role,
                is_valid_start
                or (prev_role in roles and role in roles[prev_role].followed_by),
            )
            rows.append((conv_id, turn, role, "text"))
            prev_role = role
    actual = format_turns(
        turns(spark, rows[::-1]), turns_per_part=turns_per_part
    ).collect()
    assert {
        (row.conv_id, row.position): (row.role, row.in_order) for row in actual
    } == expected


def test_control_strings_in_texts_and_roles_round_trip_without_injecting_turns(spark):
    rng = random.Random(2)
    fragments = [
        *INSTRUCTION_TEMPLATE.control_strings,
        "␛",
        "␛b",
        "a",
        "b",
        "[",
        "</",
        "s>",
        "INST]",
        "\n",
        "\\",
        "😀",
    ]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    rows = [
        (
            n // 4,
            n % 4,
            rng.choice(["user", "assistant", "tool", random_text()]),
            random_text(),
        )
        for n in range(400)
    ]
    examples_df = assemble_examples(format_turns(turns(spark, rows))).withColumn(
        "turns", parse_turns(col("text"))
    )
    assert (
        sorted(
            (row.conv_id, n, *turn)
            for row in examples_df.collect()
            for n, turn in enumerate(row.turns)
        )
        == rows
    )


def test_digests_handle_nulls_ties_duplicates_and_long_text(spark):
    long_text = "é</s>" * 100_000
    ordered_turns = [
        (0, "user", "a"),
        (0, "user", "b"),
        (1, "assistant", long_text),
        (1, "assistant", long_text),
        (2000, None, "c"),
    ]
    ordered_turns += [(None, "assistant", None)]
    digests_df = conversation_digests(
        turns(
            spark,
            [(7, *row) for row in ordered_turns[::-1]] + [(None, 0, "user", "")] * 2,
        )
    )
    actual = collect_by_id(digests_df, "conv_id")

    transcript = "".join(
        f"{role or ''}\n{text or ''}\n" for _, role, text in ordered_turns
    )
    assert actual[7].turns_sha256 == hashlib.sha256(transcript.encode()).hexdigest()
    assert actual[7].loss_sha256 == hashlib.sha256((2 * long_text).encode()).hexdigest()
    assert (actual[7].n_turns, actual[7].loss_chars, actual[7].in_order) == (
        6,
        2 * len(long_text),
        False,
    )
    assert (actual[None].n_turns, actual[None].loss_chars, actual[None].complete) == (
        2,
        0,
        False,
    )
    assert "Python" not in get_physical_plan(digests_df)


def test_long_conversation_is_split_into_bounded_parts(spark):
    rows = [(1, turn, ("user", "assistant")[turn % 2], "x") for turn in range(3000)]
    examples = (
        assemble_examples(format_turns(turns(spark, rows))).orderBy("part").collect()
    )
    assert [(example.n_turns, example.in_order) for example in examples] == [
        (1024, True),
        (1024, True),
        (952, True),
    ]


def test_custom_template_can_include_end_of_turn_token_in_loss(spark):
    roles = {
        "human": Role("<|human|>", "<|end|>", ("bot",), may_start=True),
        "bot": Role(
            "<|bot|>",
            "<|end|>",
            ("human",),
            may_end=True,
            loss_on_text=True,
            loss_on_closer=True,
        ),
    }
    formatted_df = format_turns(
        turns(spark, [(1, 0, "human", "?"), (1, 1, "bot", "!")]),
        ChatTemplate("<|go|>", roles),
    )
    (example,) = assemble_examples(formatted_df).collect()
    assert example.text == "<|go|><|human|>?<|end|><|bot|>!<|end|>"
    assert [segment.text for segment in example.segments if segment.loss] == [
        "!",
        "<|end|>",
    ]


@pytest.mark.parametrize("begin", ["", "[INST]", "INST", "][", "a!", "##"])
def test_rejects_unparseable_template(begin):
    with pytest.raises(ValueError):
        replace(INSTRUCTION_TEMPLATE, begin=begin)


def test_empty_input_returns_no_rows(spark):
    assert conversation_digests(turns(spark, [])).collect() == []
