"""Tests that formatted conversations parse back into their original turns. All turns are synthetic."""

from __future__ import annotations

import random
import re
from dataclasses import replace
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from aislekit.llm import chat
from aislekit.llm.chat import INSTRUCTION_TEMPLATE, RoleFormat
from aislekit.sources.tables import create_local_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns

pytestmark = pytest.mark.usefixtures("no_python_in_tasks")

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool"}


def test_segments_include_markers_and_loss_flags(spark):
    turns = create_local_dataframe(
        spark, [(1, 1, "assistant", "a\\b"), (1, 0, "user", "say </s>")], TURNS_SCHEMA
    )
    [example] = chat.join_parts(chat.format_parts(turns)).collect()
    assert example.formatted == r"<s>[INST]say <\/s>[/INST][ANSWER]a\\b</s>"
    assert [segment.loss for segment in example.segments] == [False] * 5 + [True, False]
    assert (example.final_state, example.valid) == ("answered", True)


@pytest.mark.parametrize("turns_per_part", [1, 2, 1024])
def test_turn_order_validation_is_independent_of_part_size(
    spark, many_partitions, turns_per_part
):
    role_sequences = [
        "".join(roles)
        for length in range(1, 6)
        for roles in product(ROLES, repeat=length)
    ]
    rows = [
        (conv_id, turn, ROLES[role], "")
        for conv_id, sequence in enumerate(role_sequences)
        for turn, role in enumerate(sequence)
    ]
    parts = chat.format_parts(
        create_local_dataframe(spark, rows[::-1], TURNS_SCHEMA),
        turns_per_part=turns_per_part,
    )
    valid_sequences = {
        role_sequences[row.conv_id]
        for row in chat.validate_turn_order(parts).filter("valid").collect()
    }
    assert valid_sequences == {
        sequence for sequence in role_sequences if re.fullmatch("s?(ua)+", sequence)
    }
    assert parts.agg(F.max("n_turns")).first()[0] == min(turns_per_part, 5)


def test_adversarial_texts_and_roles_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        *INSTRUCTION_TEMPLATE.markers,
        "\\",
        "\\\\",
        "[",
        "<",
        "/s>",
        "INST]",
        "\n",
        "$1",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(6))) for _ in range(600)),
    ]
    roles = [*ROLES.values(), None, "[SAYS]\\", "User"]
    rows = [(i // 6, i, rng.choice(roles), text) for i, text in enumerate(texts)]
    turns = with_conflicting_columns(
        create_local_dataframe(spark, rng.sample(rows, len(rows)), TURNS_SCHEMA)
    )
    examples = chat.join_parts(chat.format_parts(turns, turns_per_part=4)).orderBy(
        "conv_id"
    )
    actual = examples.select(
        chat.parse_turns(col("formatted")), chat.loss_text(col("segments"))
    ).collect()
    assert [turn for parsed, _ in actual for turn in parsed] == [
        (role or "", text or "") for *_, role, text in rows
    ]
    assistant_texts = [text or "" for *_, role, text in rows if role == "assistant"]
    assert "".join(loss_text for _, loss_text in actual) == "".join(assistant_texts)


def test_nulls_ties_and_duplicates_are_ordered_deterministically(spark):
    rows = [
        (None, None, "user", "last"),
        (None, 2, "user", "b"),
        *[(None, 2, "user", "a")] * 2,
        (None, -9, None, None),
    ]
    [example] = chat.join_parts(
        chat.format_parts(create_local_dataframe(spark, rows, TURNS_SCHEMA))
    ).collect()
    assert example.formatted == "<s>[ROLE][SAYS][/ROLE]" + "".join(
        f"[INST]{text}[/INST]" for text in [*"aab", "last"]
    )
    assert (example.conv_id, example.final_state, example.valid) == (
        None,
        chat.REJECTED,
        False,
    )


def test_custom_template_overrides_markers_turn_order_and_loss_flags(spark):
    roles = {
        "narrator": RoleFormat("{tale}", "{end}", learn_text=True, learn_closing=True)
    }
    template = replace(
        INSTRUCTION_TEMPLATE, roles=roles, transitions={"new": {"narrator": "answered"}}
    )
    turns = create_local_dataframe(spark, [(1, 0, "narrator", "once")], TURNS_SCHEMA)
    examples = chat.join_parts(chat.format_parts(turns, template), template)
    assert examples.select("valid", chat.loss_text(col("segments"))).collect() == [
        (True, "once{end}")
    ]


@pytest.mark.parametrize("beginning", ["<", "\\n", "[INST", "]]", "s>x"])
def test_rejects_markers_vulnerable_to_injection(beginning):
    with pytest.raises(ValueError, match="marker"):
        replace(INSTRUCTION_TEMPLATE, beginning=beginning)


def test_empty_input_returns_no_examples(spark):
    assert (
        chat.join_parts(
            chat.format_parts(create_local_dataframe(spark, [], TURNS_SCHEMA))
        ).collect()
        == []
    )
