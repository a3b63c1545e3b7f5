"""Tests for conversation formatting. All turns defined here are synthetic."""

import random
import re
from collections import defaultdict
from dataclasses import replace
from itertools import product

import pytest
from pyspark.sql.functions import array_join, col, lit, regexp_count

from facetframe.llm.chat import (
    INSTRUCT_TEMPLATE,
    RoleFormat,
    format_conversations,
    extract_loss_text,
    parse_turns,
    merge_conversation_parts,
)
from facetframe.llm.queries import conversation_digests, read_table
from tests.compare import assert_rows_equal, get_physical_plan
from tests.llm.corpus import frame, sha256

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def test_formats_segments_with_loss_flags(spark):
    turns_df = frame(
        spark,
        [(1, 1, "assistant", "a\\b </s>"), (1, 0, "user", "[INST]?")],
        TURNS_SCHEMA,
    )
    segments = [
        *[
            (text, False)
            for text in ("<s>", "[INST]", "[\\INST]?", "[/INST]", "[REPLY]")
        ],
        ("a\\\\b <\\/s>", True),
        ("</s>", False),
    ]
    formatted_df = format_conversations(turns_df)
    assert_rows_equal(formatted_df, [(1, 0, 1, "complete", segments)])
    assert "Python" not in get_physical_plan(formatted_df)


def test_arbitrary_text_and_roles_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        *INSTRUCT_TEMPLATE.controls,
        "\\",
        "[",
        "<",
        "INST]",
        "/s>",
        "\n",
        "😀",
        "$1",
        "\x00",
        " ",
    ]

    def generate_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    conversations = [
        [
            (
                rng.choice(["user", "assistant", "system", generate_text()]),
                generate_text(),
            )
            for _ in range(1 + i % 9)
        ]
        for i in range(200)
    ]
    conversations.append([("user", "x" * 2_000_000), ("assistant", "</s>" * 100_000)])
    rows = [
        (conv_id, i - 3, *turn)
        for conv_id, turns in enumerate(conversations)
        for i, turn in enumerate(turns)
    ]
    merged_df = merge_conversation_parts(
        format_conversations(frame(spark, rows[::-1], TURNS_SCHEMA), turns_per_part=2)
    )
    expected = [
        (
            conv_id,
            turns,
            "".join(text for role, text in turns if role == "assistant"),
            1,
        )
        for conv_id, turns in enumerate(conversations)
    ]
    columns = [
        parse_turns(col("text")),
        extract_loss_text(col("segments")),
        regexp_count("text", lit("<s>")),
    ]
    assert_rows_equal(merged_df.select("conv_id", *columns), expected)


@pytest.mark.parametrize("turns_per_part", [2, 1024])
def test_state_machine_classifies_all_short_role_sequences(spark, turns_per_part):
    roles = {"s": "system", "u": "user", "a": "assistant", "t": "tool"}
    sequences = [
        "".join(seq) for length in range(1, 6) for seq in product(roles, repeat=length)
    ]

    def get_expected_status(seq: str) -> str:
        if re.fullmatch("s?ua([ut]a)*", seq):
            return "complete"
        return "unfinished" if re.fullmatch("s|s?u(a[ut])*", seq) else "out_of_order"

    rows = [
        (conv_id, turn, roles[code], "")
        for conv_id, seq in enumerate(sequences)
        for turn, code in enumerate(seq)
    ]
    parts_df = format_conversations(
        frame(spark, rows, TURNS_SCHEMA), turns_per_part=turns_per_part
    )
    assert_rows_equal(
        parts_df.select("conv_id", "status").distinct(),
        enumerate(map(get_expected_status, sequences)),
    )


def test_handles_edge_case_inputs(spark):
    rows = [
        (None, None, "assistant", "last"),
        (None, 5, "user", None),
        *[(2, 0, "user", "b")] * 2,
        (2, 0, "user", "a"),
        (3, 0, None, "who"),
    ]
    turns_df = frame(
        spark,
        [(*row, "own", "own") for row in rows],
        f"{TURNS_SCHEMA}, status string, place string",
    )
    expected = [
        (None, "complete", "<s>[INST][/INST][REPLY]last</s>"),
        (2, "out_of_order", "<s>[INST]a[/INST][INST]b[/INST][INST]b[/INST]"),
        (3, "out_of_order", "<s>[ROLE][SAYS]who[/ROLE]"),
    ]
    assert_rows_equal(
        merge_conversation_parts(format_conversations(turns_df)).drop("segments"),
        expected,
    )
    assert format_conversations(frame(spark, [], TURNS_SCHEMA)).collect() == []


@pytest.mark.parametrize(
    "number", [lambda i: None, lambda i: i // 25, lambda i: i * 10**12]
)
def test_part_sizes_are_independent_of_turn_numbering(spark, no_broadcasts, number):
    rows = [(None, number(i), "user", f"{i // 12}") for i in range(50)]
    parts_df = format_conversations(
        frame(spark, [*rows[::-1], (1, 0, "user", "hi")], TURNS_SCHEMA),
        turns_per_part=8,
    )
    texts = [
        "".join(f"[INST]{row[-1]}[/INST]" for row in rows[start : start + 8])
        for start in range(0, 50, 8)
    ]
    expected = [
        (None, part, 7, "out_of_order", text if part else f"<s>{text}")
        for part, text in enumerate(texts)
    ]
    rendered_df = parts_df.withColumn("segments", array_join("segments.text", ""))
    assert_rows_equal(
        rendered_df, [*expected, (1, 0, 1, "unfinished", "<s>[INST]hi[/INST]")]
    )


def test_typical_conversations_use_single_shuffle(spark, sample_dir):
    plan = get_physical_plan(
        merge_conversation_parts(
            format_conversations(read_table(spark, sample_dir, "conversations"))
        )
    )
    assert (
        len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 1
        and "Join" not in plan
    )


def test_custom_template_includes_closing_marker_in_loss(spark):
    template = replace(
        INSTRUCT_TEMPLATE,
        controls=("<|start|>", "<|end|>"),
        beginning="",
        roles={
            "assistant": RoleFormat(
                "<|start|>assistant\n", "<|end|>\n", loss=True, loss_on_closing=True
            )
        },
        other_role=RoleFormat("<|start|>@", "<|end|>\n"),
        after_role_name="<|start|>\n",
    )
    turns_df = frame(
        spark, [(1, 0, "user", "hi"), (1, 1, "assistant", "ho")], TURNS_SCHEMA
    )
    merged_df = merge_conversation_parts(format_conversations(turns_df, template))
    parsed_df = merged_df.select(
        parse_turns(col("text"), template), extract_loss_text(col("segments"))
    )
    assert_rows_equal(
        parsed_df, [([("user", "hi"), ("assistant", "ho")], "ho<|end|>\n")]
    )


@pytest.mark.parametrize(
    "change",
    [
        {"after_role_name": ": "},
        {"controls": (*INSTRUCT_TEMPLATE.controls, "s>!")},
        {"controls": (*INSTRUCT_TEMPLATE.controls, "#")},
        {"other_role": RoleFormat("[INST] as", "[/ROLE]")},
        {"final_states": ("nowhere",)},
    ],
)
def test_rejects_ambiguous_template(change):
    with pytest.raises(ValueError):
        replace(INSTRUCT_TEMPLATE, **change)


def test_digests_match_input_with_nulls_and_ties(spark, sample_dir):
    edge_cases = [
        (-1, 0, "user", None),
        (-1, 1, "assistant", "b </s>"),
        (-1, 1, "assistant", "[INST] a 😀"),
    ]
    edge_cases += [(-2, None, "assistant", None), *[(-2, 0, "user", "twice")] * 2]
    df = read_table(spark, sample_dir, "conversations").unionByName(
        frame(spark, edge_cases, TURNS_SCHEMA)
    )
    transcripts = defaultdict(str)
    loss_texts = defaultdict(str)
    counts = defaultdict(int)
    for key, _, role, text in sorted(
        df.collect(), key=lambda row: (row.turn is None, *row[1:3], row.text or "")
    ):
        transcripts[key] += f"{role}\n{text or ''}\n"
        loss_texts[key] += (text or "") * (role == "assistant")
        counts[key] += 1

    expected = [
        (
            key,
            counts[key],
            sha256(transcripts[key]),
            len(loss_texts[key]),
            sha256(loss_texts[key]),
        )
        for key in counts
    ]
    assert_rows_equal(
        conversation_digests(df).drop("formatted_chars", "status"), expected
    )
