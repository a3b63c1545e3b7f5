"""Formatting conversations for training, from a declarative template and with built-in functions only.

A finite-state machine over the roles judges the order of the turns. An ordinary conversation is shuffled once and
judged where it is written. A long one is range-sorted and cut into parts: each part is run from every state, and
only those few outcomes meet to be chained, so no task gathers more than a part.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import permutations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    split_part,
    struct,
    transform,
    when,
    zip_with,
)

from facetframe.collection import quoted
from facetframe.llm.columns import text_of
from facetframe.operators.joins import LookupTable
from facetframe.operators.ranking import ANY_DEPTH, top_n_per_group

_MAX_TURN_INDEX = 2**63 - 1
_START_STATE = 0


@dataclass(frozen=True)
class RoleFormat:
    """The markers around a role's text, and whether the text and the closing marker count towards the loss."""

    opening: str
    closing: str
    loss: bool = False
    loss_on_closing: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """How conversations are written, and which orders of roles are allowed.

    ``controls`` are the strings that no text may show as they are; every marker starts with one. ``transitions``
    gives for each state the state that each allowed role leads to. The first state is the start, and a finished
    conversation ends in one of the ``final_states``. A role without a format is written as ``other_role``, with its
    name and ``after_role_name`` before its text.
    """

    controls: Sequence[str]
    beginning: str
    roles: Mapping[str, RoleFormat]
    other_role: RoleFormat
    after_role_name: str
    transitions: Mapping[str, Mapping[str, str]]
    final_states: Sequence[str]

    def __post_init__(self) -> None:
        markers = [
            self.after_role_name,
            *(
                marker
                for form in self.formats
                for marker in (form.opening, form.closing)
            ),
        ]
        if not all(marker.startswith(tuple(self.controls)) for marker in markers):
            raise ValueError("every marker must start with a control string")
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        tails = [
            control[cut:] for control in self.controls for cut in range(1, len(control))
        ]
        if any(
            tail.startswith(other) or other.startswith(tail)
            for tail, other in product(tails, self.controls)
        ):
            raise ValueError("control strings must not be able to overlap")
        if any(
            one.opening.startswith(other.opening)
            for one, other in permutations(self.formats, 2)
        ):
            raise ValueError("no role's opening may start with another's")
        named = {
            *self.final_states,
            *(state for moves in self.transitions.values() for state in moves.values()),
        }
        if not named or not named <= set(self.transitions):
            raise ValueError("every state needs an entry in the transitions")

    @property
    def formats(self) -> list[RoleFormat]:
        return [*self.roles.values(), self.other_role]


INSTRUCT_TEMPLATE = ChatTemplate(
    controls=(
        "<s>",
        "</s>",
        "[SYS]",
        "[/SYS]",
        "[INST]",
        "[/INST]",
        "[REPLY]",
        "[ROLE]",
        "[SAYS]",
        "[/ROLE]",
    ),
    beginning="<s>",
    roles={
        "system": RoleFormat("[SYS]", "[/SYS]"),
        "user": RoleFormat("[INST]", "[/INST]"),
        "assistant": RoleFormat("[REPLY]", "</s>", loss=True),
    },
    other_role=RoleFormat("[ROLE]", "[/ROLE]"),
    after_role_name="[SAYS]",
    transitions={
        "start": {"system": "instructed", "user": "asked"},
        "instructed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked", "tool": "asked"},
    },
    final_states=("answered",),
)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCT_TEMPLATE,
    *,
    turns_per_part: int = 1024,
    key: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """A row of ``key, part, n_parts, status, segments`` per conversation and ``turns_per_part`` of its turns.

    Segments are structs of ``text`` and ``loss``; written one after the other, from part 0 on, they are the
    conversation. ``status`` is the whole conversation's: ``complete``, ``unfinished`` or ``out_of_order``. All are
    formatted, so filter on it as you see fit.

    Null texts and roles are empty, and an empty role is out of order. Null keys form one conversation. Turn numbers
    only give the order: null ones come last, ties are ordered by role and then text, and a repeated row is a further
    turn. Texts of any length are kept whole. An empty table gives an empty one, and other columns are ignored.
    """
    if turns_per_part < 2:
        raise ValueError("a part needs room for two turns or more")
    number = coalesce(quoted(turn).cast("bigint"), lit(_MAX_TURN_INDEX))
    rows = turns.select(
        # Inside a struct, a null key equals itself in a join.
        struct(quoted(key).alias("id")).alias("conversation"),
        struct(
            number.alias("number"),
            text_of(role).alias("role"),
            text_of(text).alias("text"),
        ).alias("turn"),
    )
    long = LookupTable(
        rows.groupBy("conversation").count().where(col("count") > turns_per_part),
        ["conversation"],
    )
    if long.row_count:
        longest = long.table.agg(F.max("count")).first()[0]
        divided = _collect_turns_in_parts(
            long.join(rows, "left_semi"), template, turns_per_part, longest
        )
        parts = _collect_turns(long.join(rows, "left_anti"), template).unionByName(
            divided
        )
    else:
        parts = _collect_turns(rows, template)

    written = flatten(
        transform("turns", lambda one: _format_turn_segments(one, template))
    )
    begun = array_prepend(written, _make_segment(lit(template.beginning), False))
    return parts.select(
        col("conversation.id").alias(key),
        "part",
        "n_parts",
        _state_to_status(col("state"), template).alias("status"),
        when(col("part") == 0, begun).otherwise(written).alias("segments"),
    )


def merge_conversation_parts(parts: DataFrame, *, key: str = "conv_id") -> DataFrame:
    """Join the parts into one row per conversation, with its ``status``, all its ``segments`` and its ``text``.

    Only those of several parts are shuffled again. A conversation has to fit in a row for this, so train on the
    parts where one might not. Null keys form one conversation, an empty table gives an empty one, and other columns
    are ignored.
    """
    ordered = sort_array(collect_list(struct("part", "segments")))
    joined = (
        parts.where(col("n_parts") > 1)
        .groupBy(quoted(key), "status")
        .agg(flatten(ordered.segments))
    )
    whole = (
        parts.where(col("n_parts") == 1)
        .select(quoted(key), "status", "segments")
        .union(joined)
    )
    return whole.withColumn("text", array_join("segments.text", ""))


def parse_turns(
    formatted: Column, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> Column:
    """The structs of ``role`` and ``text`` from which a formatted conversation was made."""
    openings, closings = (
        _build_alternation_regex(getattr(form, end) for form in template.formats)
        for end in ("opening", "closing")
    )
    pattern = lit(f"(?s)({openings})(.*?)(?:{closings})")

    def turn(opening: Column, body: Column) -> Column:
        name, said = (
            split_part(body, lit(template.after_role_name), lit(place))
            for place in (1, 2)
        )
        known = [
            when(opening == form.opening, role) for role, form in template.roles.items()
        ]
        text = when(opening == template.other_role.opening, said).otherwise(body)
        return struct(
            coalesce(*known, unescape(name)).alias("role"), unescape(text).alias("text")
        )

    return zip_with(
        *(regexp_extract_all(formatted, pattern, group) for group in (1, 2)), turn
    )


def extract_loss_text(segments: Column) -> Column:
    """All the text that counts towards the loss, as it was before escaping."""
    return unescape(
        array_join(F.filter(segments, lambda segment: segment.loss).text, "")
    )


def escape(text: Column, template: ChatTemplate) -> Column:
    """Double every backslash, and break every control string by a backslash after its first character."""
    doubled = replace(text, lit("\\"), lit("\\\\"))
    return regexp_replace(
        doubled, f"(?s)(?={_build_alternation_regex(template.controls)}).", r"$0\\"
    )


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"(?s)\\(.)", "$1")


def _build_alternation_regex(strings: Iterable[str]) -> str:
    return "|".join(map(re.escape, sorted(set(strings))))


def _make_segment(text: Column, loss: bool) -> Column:
    return struct(text.alias("text"), lit(loss).alias("loss"))


def _format_turn_segments(turn: Column, template: ChatTemplate) -> Column:
    def written(form: RoleFormat, opening: Column) -> Column:
        return array(
            _make_segment(opening, False),
            _make_segment(escape(turn.text, template), form.loss),
            _make_segment(lit(form.closing), form.loss_on_closing),
        )

    other = template.other_role
    named = concat(
        lit(other.opening), escape(turn.role, template), lit(template.after_role_name)
    )
    known = (
        when(turn.role == role, written(form, lit(form.opening)))
        for role, form in template.roles.items()
    )
    return coalesce(*known, written(other, named))


def _collect_turns(rows: DataFrame, template: ChatTemplate) -> DataFrame:
    """Per conversation its ``turns`` in order, and the ``state`` that they lead to."""
    gathered = rows.groupBy("conversation").agg(
        sort_array(collect_list("turn")).alias("turns")
    )
    state = _run_state_machine(col("turns.role"), lit(_START_STATE), template)
    return gathered.withColumns(
        {
            "part": lit(0).cast("bigint"),
            "n_parts": lit(1).cast("bigint"),
            "state": state,
        }
    )


def _collect_turns_in_parts(
    rows: DataFrame, template: ChatTemplate, size: int, longest: int
) -> DataFrame:
    """Per conversation and ``size`` of its turns, those ``turns`` and the ``state`` that all of them lead to."""

    def part_of(place: Column) -> Column:
        return call_function("div", place, lit(size)).alias("part")

    def in_order(order: str, value: str) -> Column:
        return sort_array(
            collect_list(struct(order, col(value).alias("value")))
        ).value.alias("steps")

    def chained(state: Column) -> Column:
        return aggregate(
            "steps", state, lambda reached, outcomes: get(outcomes, reached)
        )

    numbered = top_n_per_group(
        rows, ["conversation"], [col("turn")], ANY_DEPTH, "place"
    )
    by_part = numbered.groupBy("conversation", part_of(col("place") - 1))
    states = lit(list(range(len(template.transitions))))
    runs = by_part.agg(in_order("place", "turn.role")).withColumn("n_parts", lit(1))
    runs = runs.withColumn(
        "outcomes",
        transform(
            states, lambda state: _run_state_machine(col("steps"), state, template)
        ),
    )
    turns_per_run = size
    while turns_per_run < longest:
        neighbours = runs.groupBy("conversation", part_of(col("part")))
        runs = neighbours.agg(
            in_order("part", "outcomes"), F.sum("n_parts").alias("n_parts")
        )
        runs = runs.withColumn("outcomes", transform(states, chained))
        turns_per_run *= size
    verdicts = runs.select(
        "conversation", "n_parts", get("outcomes", _START_STATE).alias("state")
    )
    return LookupTable(verdicts, ["conversation"]).join(
        by_part.agg(sort_array(collect_list("turn")).alias("turns"))
    )


def _run_state_machine(
    roles: Column, first_state: Column, template: ChatTemplate
) -> Column:
    """Run the machine over ``roles``. States are numbered as the template lists them, and null has failed."""
    states = list(template.transitions)

    def step(state: Column, role: Column) -> Column:
        moves = (
            when(
                (state == states.index(source)) & (role == allowed),
                states.index(target),
            )
            for source, allowed_roles in template.transitions.items()
            for allowed, target in allowed_roles.items()
        )
        return coalesce(*moves, lit(None).cast("int"))

    return aggregate(roles, first_state, step)


def _state_to_status(last_state: Column, template: ChatTemplate) -> Column:
    names = [
        "complete" if state in template.final_states else "unfinished"
        for state in template.transitions
    ]
    return coalesce(get(lit(names), last_state), lit("out_of_order"))
