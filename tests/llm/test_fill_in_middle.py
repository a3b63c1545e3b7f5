"""Tests for fill-in-the-middle (FIM) on compressed text against a plain-string reference implementation."""

import io
import re
from unittest.mock import Mock

import pytest
import zstandard
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from facetframe.llm.fill_in_middle import (
    Sentinels,
    fill_in_middle,
    prepare_texts,
    restore_original,
)
from facetframe.llm.frames import FrameCodec, decompress_frames, with_frames
from facetframe.llm.queries import infilling_examples
from tests.compare import assert_rows_equal, get_physical_plan, read_records
from tests.llm.corpus import DETERMINISTIC_SETTINGS, frame, prose, sha256

UNIT_PATTERNS = {
    "word": r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+",
    "line": r"[^\n]*\n|[^\n]+",
    "char": r"(?s).",
}


def reference_fim_example(doc_id, text, seed=42, percent=50, unit="word"):
    units = re.findall(UNIT_PATTERNS[unit], text)
    digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}")
    draws = [int(digest[offset : offset + 8], 16) for offset in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= percent:
        return len(units), "plain", None, None, text
    start, end = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    if draws[3] % 100 < 80:
        return (
            len(units),
            "spm",
            len(prefix),
            len(middle),
            f"<S>{suffix}<P>{prefix}<M>{middle}",
        )
    return (
        len(units),
        "psm",
        len(prefix),
        len(middle),
        f"<P>{prefix}<S>{suffix}<M>{middle}",
    )


def test_infilling_examples_match_brute_force_without_shuffle(spark, corpus_dir):
    expected = []
    for doc in read_records(corpus_dir, "documents"):
        *metadata, output = reference_fim_example(doc["doc_id"], doc["text"] or "")
        expected.append(
            (doc["doc_id"], *metadata, sha256(output), sha256(doc["text"] or ""))
        )
    report_df = infilling_examples(spark, corpus_dir)
    assert {row[2] for row in expected} == {
        "plain",
        "psm",
        "spm",
    } and "Exchange" not in get_physical_plan(report_df)
    assert_rows_equal(report_df, expected)


@DETERMINISTIC_SETTINGS
@given(
    st.text("ab \n\té😀\x85", max_size=40),
    st.sampled_from(list(UNIT_PATTERNS)),
    st.integers(4, 12),
    st.data(),
)
def test_split_at_arbitrary_offsets_matches_plain_text_slices(
    text, unit, frame_bytes, data
):
    codec = FrameCodec(unit)
    units = re.findall(UNIT_PATTERNS[unit], text)
    frames = codec.frames_of(text.encode(), frame_bytes)
    start, end = sorted(data.draw(st.integers(0, len(units))) for _ in range(2))
    positions, char_offsets = zip(
        *(codec.seek(frames, offset) for offset in (start, end))
    )

    parts = codec.split([zstd_frame["data"] for zstd_frame in frames], positions)

    expected = list(map("".join, (units[:start], units[start:end], units[end:])))
    assert [
        "".join(content.decode() for content in codec.stream(part)) for part in parts
    ] == expected
    assert char_offsets == (len(expected[0]), len(expected[0] + expected[1]))
    assert [zstd_frame["units"] for zstd_frame in frames[-1:]] == [len(units)] * bool(
        text
    )


def test_split_decompresses_only_boundary_frames_and_reuses_the_rest():
    codec = FrameCodec()
    text = prose(0, 5_000).encode()
    frames = codec.frames_of(text, 256)
    payloads = [zstd_frame["data"] for zstd_frame in frames]
    codec._unpack = Mock(wraps=codec._unpack)

    parts = codec.split(
        payloads, [codec.seek(frames, offset)[0] for offset in (1_000, 4_000)]
    )

    assert (
        len({call.args for call in codec._unpack.call_args_list}) == 2
        and len(payloads) > 100
    )
    assert len(set(payloads).difference(*parts)) == 2
    stream = io.BytesIO(b"".join(payload for part in parts for payload in part))
    assert (
        zstandard.ZstdDecompressor()
        .stream_reader(stream, read_across_frames=True)
        .read()
        == text
    )


@pytest.mark.parametrize("unit", UNIT_PATTERNS)
def test_stored_frames_are_resplit_for_each_seed(spark, tmp_path, unit):
    rows = [(doc_id, f"<P {prose(doc_id, 40)}é😀 <") for doc_id in range(30)]
    prepare_texts(frame(spark, rows), unit=unit, frame_bytes=32).write.parquet(
        str(tmp_path / "framed")
    )
    for seed in (1, 2):
        stored_df = spark.read.parquet(str(tmp_path / "framed"))
        fim_df = fill_in_middle(
            stored_df, seed=seed, percent=90, spm_percent=80, unit=unit
        )
        actual_df = fim_df.select(
            "n",
            "form",
            "prefix_chars",
            "middle_chars",
            decompress_frames(col("output")),
        )
        assert_rows_equal(
            actual_df,
            [
                reference_fim_example(doc_id, text, seed, 90, unit)
                for doc_id, text in rows
            ],
        )


def test_restores_original_when_sentinels_span_frames(spark):
    sentinels = Sentinels("<|prefix|>", "<|suffix|>", "<|middle|>")
    rows = [(doc_id, f"<|prefix {prose(doc_id, 20)} <P> <|") for doc_id in range(20)]
    fim_df = fill_in_middle(
        prepare_texts(frame(spark, rows), sentinels=sentinels),
        percent=100,
        sentinels=sentinels,
    )
    reframed_df = with_frames(
        fim_df.select("doc_id", "form", decompress_frames(col("output")).alias("text")),
        frame_bytes=4,
    )
    restored_text = decompress_frames(
        restore_original(col("frames.data"), col("form"), sentinels)
    )
    assert_rows_equal(
        reframed_df.where("form != 'plain'").select("doc_id", restored_text), rows
    )


@pytest.mark.parametrize(
    "marks",
    [("<a>", "<a>", "<b>"), ("", "<a>", "<b>"), ("aa", "b", "c"), ("ab", "bc", "d")],
)
def test_rejects_ambiguous_sentinels(marks):
    with pytest.raises(ValueError, match="told apart"):
        Sentinels(*marks)


def test_handles_edge_case_inputs(spark):
    rows = [
        *[(1, "a b c ")] * 2,
        (None, " d e"),
        (2, None),
        (3, ""),
        (4, "a <M> b"),
        (-5, "x" * 3_000_000 + " y"),
    ]
    conflicting_cols = ["frames", "n", "form", "output", "holds_sentinel", "_plan"]
    schema = ", ".join(
        ["doc_id bigint, text string", *(f"{name} string" for name in conflicting_cols)]
    )
    prepared_df = prepare_texts(
        frame(spark, [(*row, *conflicting_cols) for row in rows], schema)
    )
    fim_df = fill_in_middle(prepared_df, seed=42, percent=100, spm_percent=80)
    actual_df = fim_df.select(
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        decompress_frames(col("output")),
        "_plan",
    )
    assert_rows_equal(
        actual_df,
        [
            (*reference_fim_example(doc_id, text or "", percent=100), "_plan")
            for doc_id, text in rows
        ],
    )
    assert fill_in_middle(prepare_texts(frame(spark, []))).collect() == []
