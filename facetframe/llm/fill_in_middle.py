"""Fill-in-the-middle (FIM) transformation of training documents (Bavarian et al., 2022).

Texts stay compressed as :mod:`~facetframe.llm.frames`. Spark derives the form and two split points from the key and the
stored unit count. Each task then decompresses only the one or two frames containing a split point and reorders the
rest as they are. A corpus can therefore be compressed once and re-split with a new seed every epoch, without a shuffle.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from itertools import permutations, product

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat_ws,
    conv,
    greatest,
    least,
    lit,
    sha2,
    struct,
    substring,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from facetframe.collection import quoted
from facetframe.llm.columns import text_of, unique_column_name, with_struct_fields
from facetframe.llm.frames import FrameCodec, FramePosition, total, with_frames

PLAIN_FORM = "plain"
LAYOUTS = {"psm": ("prefix", "suffix", "middle"), "spm": ("suffix", "prefix", "middle")}
"""Segment order for each FIM form. Each segment is preceded by its sentinel."""

_FRAME_DATA_TYPE = pa.list_(pa.binary())
_FIM_RESULT_TYPE = pa.struct(
    [
        ("prefix_chars", pa.int64()),
        ("middle_chars", pa.int64()),
        ("output", _FRAME_DATA_TYPE),
    ]
)


@dataclass(frozen=True)
class Sentinels:
    """Tokens that mark the start of each segment.

    Sentinels must not overlap themselves or each other, so that adjacent text cannot create a false match.
    """

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        tokens = astuple(self)
        suffix_pairs = (
            (token[start:], other)
            for token, other in product(tokens, repeat=2)
            for start in range(1, len(token))
        )
        if any(token in other for token, other in permutations(tokens, 2)) or any(
            b.startswith(a) for a, b in suffix_pairs
        ):
            raise ValueError(
                f"the sentinels {tokens} could not be told apart in an output"
            )


def prepare_texts(
    docs: DataFrame,
    *,
    text: str = "text",
    sentinels: Sentinels = Sentinels(),
    **frame_options: int | str,
) -> DataFrame:
    """Replace the text column with ``frames`` and add a ``holds_sentinel`` flag. Persist the result for reuse.

    ``frame_options`` are passed to :func:`~facetframe.llm.frames.with_frames`, which also documents the edge cases.
    """
    holds_sentinel = greatest(
        *(text_of(text).contains(token) for token in astuple(sentinels))
    )
    return (
        with_frames(docs, text=text, **frame_options)
        .withColumn("holds_sentinel", holds_sentinel)
        .drop(text)
    )


def fill_in_middle(
    prepared_df: DataFrame,
    *,
    key: str = "doc_id",
    seed: int = 0,
    percent: int = 50,
    spm_percent: int = 50,
    unit: str = "word",
    sentinels: Sentinels = Sentinels(),
) -> DataFrame:
    """Add ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` to the result of :func:`prepare_texts`.

    ``n`` is the number of units in the text; ``unit`` and ``sentinels`` must match those used to prepare it. Four
    pseudo-random values are derived from the SHA-256 digest of ``seed:key``: two split points from 0 to ``n``, whether
    the text is among the ``percent`` sampled for FIM, and if so, whether it is among the ``spm_percent`` that put the
    suffix first. Texts that are not sampled, are empty or contain a sentinel get the form ``plain`` and null lengths.
    ``output`` is a list of compressed frames; read it with :func:`~facetframe.llm.frames.decompress_frames`.

    A null key is treated as an empty string, and null frames as an empty text. Rows with the same key get the same
    random values, and duplicates are preserved. Equal split points give an empty middle. Empty input gives empty
    output. Other columns pass through unless an output column has the same name, in which case they are overwritten.
    """

    @arrow_udf(from_arrow_type(_FIM_RESULT_TYPE))
    def apply_fim(
        frames: pa.Array,
        forms: pa.Array,
        middle_starts: pa.Array,
        middle_ends: pa.Array,
    ) -> pa.Array:
        codec = FrameCodec(unit)
        sentinel_frames = {
            segment: codec.literal(token) for segment, token in vars(sentinels).items()
        }
        rows = zip(
            frames,
            forms.to_pylist(),
            middle_starts.to_pylist(),
            middle_ends.to_pylist(),
        )
        return pa.array(
            [
                _rearrange_frames(
                    codec, sentinel_frames, row_frames.as_py() or [], *plan
                )
                for row_frames, *plan in rows
            ],
            _FIM_RESULT_TYPE,
        )

    temp_col = unique_column_name(prepared_df, "plan")
    plan = col(temp_col)
    n = total(col("frames"), "units")
    digest = sha2(concat_ws("", lit(f"{seed}:"), quoted(key).cast("string")), 256)
    split_a, split_b, fim_hash, spm_hash = (
        conv(substring(plan, 1 + 8 * i, 8), 16, 10).cast("bigint") for i in range(4)
    )
    is_plain = (n == 0) | col("holds_sentinel") | (fim_hash % 100 >= percent)
    plan_struct = struct(
        when(is_plain, PLAIN_FORM)
        .when(spm_hash % 100 < spm_percent, "spm")
        .otherwise("psm")
        .alias("form"),
        least(split_a % (n + 1), split_b % (n + 1)).alias("first"),
        greatest(split_a % (n + 1), split_b % (n + 1)).alias("second"),
    )
    planned_df = (
        prepared_df.withColumn(temp_col, digest)
        .withColumn(temp_col, plan_struct)
        .withColumns({"n": n, "form": plan.form})
    )
    return with_struct_fields(
        planned_df, apply_fim("frames", "form", plan.first, plan.second)
    ).drop(temp_col)


def restore_original(
    output: Column, form: Column, sentinels: Sentinels = Sentinels()
) -> Column:
    """Reconstruct the frames of the original text using only ``output`` and ``form``.

    Sentinels are located in the decompressed stream, so this also works if the output has been re-chunked into
    different frames. A missing sentinel raises an error.
    """

    @arrow_udf(from_arrow_type(_FRAME_DATA_TYPE))
    def restore_order(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        codec = FrameCodec()
        rows = zip(outputs, forms.to_pylist())
        return pa.array(
            [
                _restore_frames(codec, sentinels, data.as_py() or [], row_form)
                for data, row_form in rows
            ],
            _FRAME_DATA_TYPE,
        )

    return restore_order(output, form)


def _rearrange_frames(
    codec: FrameCodec,
    sentinel_frames: dict[str, bytes],
    frames: list[dict],
    form: str,
    middle_start: int,
    middle_end: int,
) -> dict:
    data = [frame["data"] for frame in frames]
    if form == PLAIN_FORM:
        return {"output": data}
    (start_pos, start_char), (end_pos, end_char) = codec.seek(
        frames, middle_start
    ), codec.seek(frames, middle_end)
    segments = dict(
        zip(("prefix", "middle", "suffix"), codec.split(data, [start_pos, end_pos]))
    )
    output = [
        frame
        for segment in LAYOUTS[form]
        for frame in (sentinel_frames[segment], *segments[segment])
    ]
    return {
        "prefix_chars": start_char,
        "middle_chars": end_char - start_char,
        "output": output,
    }


def _restore_frames(
    codec: FrameCodec, sentinels: Sentinels, data: list[bytes], form: str | None
) -> list[bytes]:
    if form not in LAYOUTS:
        return data
    bounds = _find_sentinel_bounds(
        codec, data, [getattr(sentinels, segment).encode() for segment in LAYOUTS[form]]
    )
    segments = dict(zip(LAYOUTS[form], codec.split(data, bounds)[2::2]))
    return segments["prefix"] + segments["middle"] + segments["suffix"]


def _find_sentinel_bounds(
    codec: FrameCodec, data: Sequence[bytes], tokens: Sequence[bytes]
) -> list[FramePosition]:
    """Return the start and end positions of ``tokens``, which must appear in order. A token may span several frames."""
    frame_starts, bounds, pending, buffer = [0], [], list(tokens), b""
    for content in codec.stream(data):
        frame_starts.append(frame_starts[-1] + len(content))
        buffer += content
        while pending and pending[0] in buffer:
            _, token, buffer = buffer.partition(pending.pop(0))
            bounds += [
                frame_starts[-1] - len(buffer) - len(token),
                frame_starts[-1] - len(buffer),
            ]
        if not pending:
            frame_indices = [bisect_right(frame_starts, bound) - 1 for bound in bounds]
            return [
                FramePosition(index, bound - frame_starts[index])
                for index, bound in zip(frame_indices, bounds)
            ]
        buffer = buffer[-len(pending[0]) :]
    raise ValueError(f"an output lacks the sentinel {pending[0].decode()}")
