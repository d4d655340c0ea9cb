"""Chat formatting from a declarative template, entirely in Spark expressions.

A finite-state machine over the roles validates the turn order. Each turn is rendered as text segments,
each with a loss mask flag that marks whether a model should be trained to produce it.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    collect_list,
    concat,
    flatten,
    floor,
    get,
    length,
    lit,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

from aislekit.llm.words import text_or_empty

REJECTED = "rejected"
TURNS_PER_PART = 1024


@dataclass(frozen=True)
class RoleFormat:
    """The markers around a role's text, and whether the text and closing marker count towards the loss."""

    opening: str
    closing: str
    learn_text: bool = False
    learn_closing: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """The turn formats and allowed turn order for a conversation.

    ``transitions`` maps a state and role to the next state; undefined transitions go to the sink state ``REJECTED``.
    For a role missing from ``roles``, its name and text are delimited by the three ``other_role`` markers.
    """

    beginning: str
    roles: Mapping[str, RoleFormat]
    other_role: tuple[str, str, str]
    start: str
    transitions: Mapping[str, Mapping[str, str]]
    accepting: frozenset[str]

    def __post_init__(self) -> None:
        if any(len(marker) < 2 or "\\" in marker for marker in self.markers):
            raise ValueError("A marker needs at least two characters and no backslash.")
        for first, second in product(self.markers, repeat=2):
            has_overlap = any(
                second.startswith(first[start:]) for start in range(1, len(first))
            )
            if has_overlap or first != second and first in second:
                raise ValueError(
                    f"The markers {first} and {second} overlap, so a text could forge one."
                )
        if len(
            {fmt.opening for fmt in self.roles.values()} | {self.other_role[0]}
        ) <= len(self.roles):
            raise ValueError("Every role needs an opening marker of its own.")

    @property
    def markers(self) -> list[str]:
        """The sorted, distinct control markers used by the template."""
        role_markers = [
            marker
            for fmt in self.roles.values()
            for marker in (fmt.opening, fmt.closing)
        ]
        return sorted({self.beginning, *role_markers, *self.other_role})

    @property
    def states(self) -> list[str]:
        """All states. Expressions refer to a state by its index in this list, with ``REJECTED`` at index 0."""
        target_states = {
            state
            for transitions in self.transitions.values()
            for state in transitions.values()
        }
        return [REJECTED, *sorted({self.start, *self.transitions, *target_states})]


INSTRUCTION_TEMPLATE = ChatTemplate(
    beginning="<s>",
    roles={
        "system": RoleFormat("[SYS]", "[/SYS]"),
        "user": RoleFormat("[INST]", "[/INST]"),
        "assistant": RoleFormat("[ANSWER]", "</s>", learn_text=True),
    },
    other_role=("[ROLE]", "[SAYS]", "[/ROLE]"),
    start="new",
    transitions={
        "new": {"system": "briefed", "user": "asked"},
        "briefed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    },
    accepting=frozenset({"answered"}),
)


def escape(text: Column, template: ChatTemplate) -> Column:
    """Double every backslash, then escape each control marker by inserting a backslash after its first character."""
    backslash_escaped = replace(text, lit("\\"), lit("\\\\"))
    return reduce(
        lambda escaped, marker: replace(
            escaped, lit(marker), lit(f"{marker[0]}\\{marker[1:]}")
        ),
        template.markers,
        backslash_escaped,
    )


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`. Also works on a concatenation of escaped texts."""
    return regexp_replace(text, r"(?s)\\(.)", "$1")


def format_parts(
    turns_df: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per conversation ``part``.

    A part spans ``turns_per_part`` turn numbers, so very long conversations are distributed across tasks. Each
    part has ``n_turns``, ``segments`` (``text``, ``loss``) and ``moves``, a transition table that maps every
    possible state before the part to the state after it.

    All turns are retained, even if their order is invalid or rows are duplicated. A null text or role is treated as
    empty, null turn numbers sort last, and ties are broken by role and text. Rows with a null ``conv_id`` form
    one conversation. Other columns are ignored, and empty input yields no parts.
    """
    turn_struct = struct("turn", text_or_empty("role"), text_or_empty("text"))
    part_index = coalesce(floor(F.col("turn") / turns_per_part), lit(2**63 - 1))
    grouped = turns_df.select(
        "conv_id", part_index.alias("part"), turn_struct.alias("turn")
    ).groupBy("conv_id", "part")
    states = sequence(lit(0), lit(len(template.states) - 1))

    def run_state_machine(start_state: Column) -> Column:
        return aggregate(
            F.col("turns.role"),
            start_state,
            lambda state, role: _next_state(state, role, template),
        )

    return grouped.agg(sort_array(collect_list("turn")).alias("turns")).select(
        "conv_id",
        "part",
        size("turns").cast("long").alias("n_turns"),
        flatten(
            transform(
                "turns",
                lambda turn: _build_segments(turn["role"], turn["text"], template),
            )
        ).alias("segments"),
        transform(states, run_state_machine).alias("moves"),
    )


def _next_state(state: Column, role: Column, template: ChatTemplate) -> Column:
    state_index = template.states.index
    result = lit(0)
    for source, transitions in template.transitions.items():
        for role_name, target in transitions.items():
            result = when(
                (state == state_index(source)) & (role == role_name),
                state_index(target),
            ).otherwise(result)
    return result


def _build_segments(role: Column, text: Column, template: ChatTemplate) -> Column:
    def render_turn(opening: Column, fmt: RoleFormat) -> Column:
        texts = [opening, escape(text, template), lit(fmt.closing)]
        loss_mask = [False, fmt.learn_text, fmt.learn_closing]
        return array(
            *[
                struct(col.alias("text"), lit(flag).alias("loss"))
                for col, flag in zip(texts, loss_mask)
            ]
        )

    prefix, separator, suffix = template.other_role
    result = render_turn(
        concat(lit(prefix), escape(role, template), lit(separator)),
        RoleFormat(prefix, suffix),
    )
    for role_name, fmt in template.roles.items():
        result = when(role == role_name, render_turn(lit(fmt.opening), fmt)).otherwise(
            result
        )
    return result


def validate_turn_order(
    parts_df: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Return each conversation's ``final_state`` and ``valid`` flag without aggregating its text."""
    return _collect_sorted_parts(parts_df, "moves").select(
        "conv_id", *_validation_columns(template)
    )


def join_parts(
    parts_df: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Build one training example per conversation: ``segments``, ``formatted`` text, ``final_state`` and ``valid``.

    For conversations too large to fit in a single value, keep the parts and use :func:`validate_turn_order`.
    """
    bos_segment = struct(
        lit(template.beginning).alias("text"), lit(False).alias("loss")
    )
    segments = concat(array(bos_segment), flatten("parts.segments")).alias("segments")
    examples_df = _collect_sorted_parts(parts_df, "moves", "segments").select(
        "conv_id", segments, *_validation_columns(template)
    )
    return examples_df.withColumn("formatted", array_join("segments.text", ""))


def _collect_sorted_parts(parts_df: DataFrame, *columns: str) -> DataFrame:
    return parts_df.groupBy("conv_id").agg(
        sort_array(collect_list(struct("part", *columns))).alias("parts")
    )


def _validation_columns(template: ChatTemplate) -> list[Column]:
    start_state = lit(template.states.index(template.start))
    final_state = get(
        lit(template.states),
        aggregate(
            "parts.moves",
            start_state,
            lambda state, transitions: get(transitions, state),
        ),
    )
    return [
        final_state.alias("final_state"),
        final_state.isin(*template.accepting).alias("valid"),
    ]


def loss_text(segments: Column) -> Column:
    """Concatenate and unescape the text of the segments that count towards the loss."""
    return unescape(
        array_join(F.filter(segments, lambda segment: segment["loss"])["text"], "")
    )


def parse_turns(
    formatted: Column, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> Column:
    """Parse a formatted conversation back into its turns (``role``, ``text``)."""
    prefix, separator, suffix = template.other_role
    opening_pattern = "|".join(
        map(re.escape, [prefix, *(fmt.opening for fmt in template.roles.values())])
    )

    def strip_markers(raw_turn: Column, opening: str, closing: str) -> Column:
        return substring(
            raw_turn, len(opening) + 1, length(raw_turn) - len(opening) - len(closing)
        )

    def build_turn(role: Column, text: Column) -> Column:
        return struct(role.alias("role"), unescape(text).alias("text"))

    def parse_turn(raw_turn: Column) -> Column:
        body = strip_markers(raw_turn, prefix, suffix)
        result = build_turn(
            unescape(substring_index(body, separator, 1)),
            substring_index(body, separator, -1),
        )
        for role_name, fmt in template.roles.items():
            known_role_turn = build_turn(
                lit(role_name), strip_markers(raw_turn, fmt.opening, fmt.closing)
            )
            result = when(raw_turn.startswith(fmt.opening), known_role_turn).otherwise(
                result
            )
        return result

    return transform(
        F.filter(
            split(formatted, f"(?={opening_pattern})"), lambda _, index: index > 0
        ),
        parse_turn,
    )
