"""Chat formatting: a state machine over roles validates turn order, and a template renders turns as segments.

Implemented entirely with built-in DataFrame functions.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import product
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_repeat,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    first,
    flatten,
    floor,
    lag,
    lit,
    max_by,
    replace,
    row_number,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

TURNS_PER_PART = 1024
_START_STATE = 0
_UNKNOWN_STATE = -1


@dataclass(frozen=True)
class Role:
    """A state in the role state machine, with its turn delimiters, allowed transitions and loss mask settings."""

    opener: str
    closer: str
    followed_by: tuple[str, ...]
    may_start: bool = False
    may_end: bool = False
    loss_on_text: bool = False
    loss_on_closer: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """The roles and control strings of a chat format.

    A turn with an unknown role renders as ``other_role[0]``, role name, ``other_role[1]``, text, ``other_role[2]``.
    In role names and text, the escape character and each control string are encoded as the escape character
    followed by a letter.
    """

    begin: str
    roles: Mapping[str, Role]
    other_role: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")
    escape_character: str = "␛"

    def __post_init__(self):
        openers = [role.opener for role in self.roles.values()] + [self.other_role[0]]
        non_openers = {self.begin, self.other_role[1], *self.closers}
        if len(set(openers) - non_openers) < len(openers):
            raise ValueError("every role needs an opener of its own")
        for marker, other in product(self.control_strings, repeat=2):
            if (
                not marker
                or self.escape_character in marker
                or marker[0] in ascii_lowercase
            ):
                raise ValueError(
                    f"control string {marker!r} could not be told from escaped text"
                )
            if (marker != other and marker in other) or any(
                other.startswith(marker[i:]) for i in range(1, len(marker))
            ):
                raise ValueError(
                    f"control strings {marker!r} and {other!r} overlap, so a text could forge one"
                )

    @property
    def closers(self) -> list[str]:
        return [role.closer for role in self.roles.values()] + [self.other_role[2]]

    @property
    def control_strings(self) -> list[str]:
        markers = [
            marker
            for role in self.roles.values()
            for marker in (role.opener, role.closer)
        ]
        return list(dict.fromkeys([self.begin, *markers, *self.other_role]))

    def escape(self, text: Column) -> Column:
        """Replace control strings and the escape character with their escape sequences."""
        return reduce(
            lambda acc, pair: replace(acc, *map(lit, pair)), self._codes(), text
        )

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape`` to restore the original text."""
        return reduce(
            lambda acc, pair: replace(acc, *map(lit, pair[::-1])),
            self._codes()[::-1],
            text,
        )

    def _codes(self) -> list[tuple[str, str]]:
        reserved_strings = [self.escape_character, *self.control_strings]
        return [
            (text, self.escape_character + ascii_lowercase[index])
            for index, text in enumerate(reserved_strings)
        ]


INSTRUCTION_TEMPLATE = ChatTemplate(
    begin="<s>",
    roles={
        "system": Role("[SYS]", "[/SYS]", followed_by=("user",), may_start=True),
        "user": Role("[INST]", "[/INST]", followed_by=("assistant",), may_start=True),
        "assistant": Role(
            "[REPLY]",
            "</s>",
            followed_by=("user", "tool"),
            may_end=True,
            loss_on_text=True,
        ),
        "tool": Role("[TOOL]", "[/TOOL]", followed_by=("assistant", "tool")),
    },
)


def format_turns(
    turns_df: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Validate turn order and apply the chat template to each (conv_id, turn, role, text) row.

    Returns conv_id, part, position (zero-based), role, in_order (the role transition is valid), may_end (the
    conversation may end on this turn) and segments, an array of (text, loss). Out-of-order turns are flagged
    but still formatted, and the state machine continues from their role.

    Conversations are partitioned into parts of ``turns_per_part`` turn numbers. Only each part's row count and final
    state are shared across parts, so a very long conversation is distributed over many tasks.

    A null text or role is treated as empty, and an empty or unknown role is always out of order. Null turn numbers
    sort last. Ties are broken by role and text, and duplicate rows count as separate turns. Rows with a null conv_id
    form one conversation. Other columns are ignored, and empty input produces empty output.
    """
    role, text = (coalesce(col(name), lit("")).alias(name) for name in ("role", "text"))
    part = coalesce(floor(col("turn") / turns_per_part), lit(2**63 - 1))
    df = turns_df.select("conv_id", part.alias("part"), "turn", role, text)
    df = df.withColumn(
        "state",
        _lookup_by_role(
            {name: _role_state(template, name) for name in template.roles},
            _UNKNOWN_STATE,
        ),
    )

    part_window = Window.partitionBy("conv_id", "part").orderBy("turn", "role", "text")
    # Each part's entry row sorts before its turns and carries the final state and turn count of the preceding parts.
    transitions_df = df.unionByName(
        _part_entry_states(df), allowMissingColumns=True
    ).withColumns(
        {
            "previous": lag("state").over(part_window),
            "position": first("turns_before").over(part_window)
            + row_number().over(part_window)
            - 2,
        }
    )
    return transitions_df.filter(col("role").isNotNull()).select(
        "conv_id",
        "part",
        "position",
        "role",
        _is_valid_transition(template).alias("in_order"),
        _role_setting(template, "may_end", False).alias("may_end"),
        _build_segments(template).alias("segments"),
    )


def assemble_examples(formatted_turns_df: DataFrame, by_part: bool = True) -> DataFrame:
    """Aggregate the output of ``format_turns`` into training examples.

    Returns conv_id, part, n_turns, in_order (all turns are in order), complete (the last turn may end a conversation),
    segments and text. If ``by_part`` is False, each conversation becomes one example regardless of length and must
    fit in a single row.
    """
    group_keys = ["conv_id", "part"] if by_part else ["conv_id"]
    examples_df = formatted_turns_df.groupBy(*group_keys).agg(
        count("*").alias("n_turns"),
        bool_and("in_order").alias("in_order"),
        max_by("may_end", "position").alias("complete"),
        flatten(
            sort_array(collect_list(struct("position", "segments")))["segments"]
        ).alias("segments"),
    )
    return examples_df.withColumn("text", array_join("segments.text", ""))


def parse_turns(text: Column, template: ChatTemplate = INSTRUCTION_TEMPLATE) -> Column:
    """Parse formatted text back into an array of (role, text) structs using only its control strings."""
    name_opener, name_closer, _ = template.other_role

    def make_turn(role: Column, body: Column) -> Column:
        return struct(role.alias("role"), body.alias("text"))

    def parse_turn(raw_turn: Column) -> Column:
        name = substr(
            substring_index(raw_turn, name_closer, 1), lit(len(name_opener) + 1)
        )
        parsed = make_turn(name, substring_index(raw_turn, name_closer, -1))
        for role_name, role in template.roles.items():
            body = substr(raw_turn, lit(len(role.opener) + 1))
            parsed = when(
                raw_turn.startswith(role.opener), make_turn(lit(role_name), body)
            ).otherwise(parsed)
        return parsed

    raw_turns = split(
        replace(text, lit(template.begin)), "|".join(map(re.escape, template.closers))
    )
    escaped = transform(
        F.filter(raw_turns, lambda raw_turn: raw_turn != ""), parse_turn
    )
    return transform(
        escaped,
        lambda turn: make_turn(
            template.unescape(turn["role"]), template.unescape(turn["text"])
        ),
    )


def extract_target_text(
    segments: Column, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> Column:
    """Return the training target: the segments that contribute to the loss, concatenated in order and unescaped."""
    return template.unescape(
        array_join(F.filter(segments, lambda segment: segment["loss"])["text"], "")
    )


def _part_entry_states(turns_df: DataFrame) -> DataFrame:
    """Return one row per part with its initial state and the number of preceding turns."""
    parts_df = turns_df.groupBy("conv_id", "part").agg(
        count("*").alias("size"),
        F.max(struct("turn", "role", "state"))["state"].alias("last_state"),
    )
    conversation_window = Window.partitionBy("conv_id").orderBy("part")
    return parts_df.select(
        "conv_id",
        "part",
        lag("last_state", default=_START_STATE)
        .over(conversation_window)
        .alias("state"),
        (F.sum("size").over(conversation_window) - col("size")).alias("turns_before"),
    )


def _is_valid_transition(template: ChatTemplate) -> Column:
    def get_predecessors(name: str) -> list[int]:
        states = [
            _role_state(template, other)
            for other, role in template.roles.items()
            if name in role.followed_by
        ]
        return [*states, _START_STATE] if template.roles[name].may_start else states

    return _lookup_by_role(
        {name: col("previous").isin(get_predecessors(name)) for name in template.roles},
        False,
    )


def _build_segments(template: ChatTemplate) -> Column:
    def make_segment(text: Column, loss: Column) -> Column:
        return struct(text.alias("text"), loss.alias("loss"))

    name_opener, name_closer, other_closer = map(lit, template.other_role)
    other_opener = concat(name_opener, template.escape(col("role")), name_closer)
    turn_segments = array(
        make_segment(_role_setting(template, "opener", other_opener), lit(False)),
        make_segment(
            template.escape(col("text")), _role_setting(template, "loss_on_text", False)
        ),
        make_segment(
            _role_setting(template, "closer", other_closer),
            _role_setting(template, "loss_on_closer", False),
        ),
    )
    prefix = array_repeat(
        make_segment(lit(template.begin), lit(False)),
        (col("position") == 0).cast("int"),
    )
    return concat(prefix, turn_segments)


def _role_state(template: ChatTemplate, role: str) -> int:
    return list(template.roles).index(role) + 1


def _role_setting(
    template: ChatTemplate, setting: str, default: Column | bool
) -> Column:
    return _lookup_by_role(
        {name: getattr(role, setting) for name, role in template.roles.items()}, default
    )


def _lookup_by_role(values: Mapping[str, object], default: object) -> Column:
    return coalesce(
        *(when(col("role") == name, lit(value)) for name, value in values.items()),
        lit(default),
    )
