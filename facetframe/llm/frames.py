"""Texts stored as independent Zstandard frames, which can be cut at any unit without unpacking the rest.

A text becomes a list of frames of bounded size. Each carries its compressed ``data`` and how many ``units``, ``chars``
and ``bytes`` the text has up to the frame's end. A binary search on those counts finds the one frame in which a cut
falls. Frames end between code points, not between units, so no long word makes a frame large. Laid end to end, the
``data`` of any list of frames is an ordinary Zstandard stream.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit, try_element_at
from pyspark.sql.pandas.types import from_arrow_type

from facetframe.llm.arrays import make_byte_mask
from facetframe.llm.columns import bytes_of

FRAMES_TYPE = pa.list_(
    pa.struct(
        [
            *((count, pa.int64()) for count in ("units", "chars", "bytes")),
            ("data", pa.binary()),
        ]
    )
)

_ALL_BYTES_MASK = np.ones(256, bool)
_WHITESPACE_MASK = make_byte_mask(b" \t\n\v\f\r")
_CHAR_START_MASK = ~make_byte_mask(bytes(range(0x80, 0xC0)))
_MAX_UTF8_CHAR_BYTES = 4

# A unit ends between a byte of the first class and one of the second, and at the end of the text.
UNITS = {
    "word": (~_WHITESPACE_MASK, _WHITESPACE_MASK),
    "line": (make_byte_mask(b"\n"), _ALL_BYTES_MASK),
    "char": (_ALL_BYTES_MASK, _CHAR_START_MASK),
}


class FramePosition(NamedTuple):
    """A place in a list of frames: ``offset`` unpacked bytes into the frame number ``frame``."""

    frame: int
    offset: int


def with_frames(
    docs: DataFrame,
    *,
    text: str = "text",
    unit: str = "word",
    frame_bytes: int = 16_384,
    level: int = 1,
) -> DataFrame:
    """Add to every row its text as ``frames`` of at most ``frame_bytes`` bytes each, counted in one of the ``UNITS``.

    A ``word`` includes the white space before it, and white space at the end of a text is a word of its own.

    Null and empty texts have no frames. Texts of any length are stored whole. Each row is handled by itself, so
    repeated rows stay and an empty table gives an empty one. Other columns pass through, but ``frames`` is replaced.
    """
    if unit not in UNITS or frame_bytes < _MAX_UTF8_CHAR_BYTES:
        raise ValueError(
            f"a unit is one of {', '.join(UNITS)}, and a frame holds at least {_MAX_UTF8_CHAR_BYTES} bytes"
        )

    @arrow_udf(from_arrow_type(FRAMES_TYPE))
    def framed(texts: pa.Array) -> pa.Array:
        codec = FrameCodec(unit, level)
        return pa.array(
            [codec.frames_of(one.as_py(), frame_bytes) for one in texts], FRAMES_TYPE
        )

    return docs.withColumn("frames", framed(bytes_of(text)))


def total(frames: Column, count: str) -> Column:
    """How many ``units``, ``chars`` or ``bytes`` a text has, without unpacking it."""
    return coalesce(try_element_at(frames, lit(-1))[count], lit(0))


def decompress_frames(data: Column) -> Column:
    """The text that a list of compressed frames holds."""

    @arrow_udf("binary")
    def unpack(lists: pa.Array) -> pa.Array:
        codec = FrameCodec()
        return pa.array(
            [b"".join(codec.stream(one.as_py() or ())) for one in lists], pa.binary()
        )

    return unpack(data).cast("string")


def sha256_frames(data: Column) -> Column:
    """The digest of the text that a list of compressed frames holds. One frame is unpacked at a time."""

    @arrow_udf("string")
    def digest(lists: pa.Array) -> pa.Array:
        codec = FrameCodec()
        return pa.array([codec.sha256(one.as_py() or ()) for one in lists], pa.string())

    return digest(data)


class FrameCodec:
    """Packs, seeks and slices the frames of one text after another, inside a task."""

    def __init__(self, unit: str = "word", level: int = 1):
        self._before, self._after = UNITS[unit]
        self._pack = zstandard.ZstdCompressor(level).compress
        self._unpack = zstandard.ZstdDecompressor().decompress
        self._opened = b"", b""

    def frames_of(self, text: bytes, frame_bytes: int) -> list[dict]:
        frames, units, chars, start = [], 0, 0, 0
        while start < len(text):
            stop = _find_frame_end(text, start + frame_bytes)
            # One more byte tells whether a unit ends with the frame.
            units += len(self._unit_ends(text[start : stop + 1])) + (stop == len(text))
            chars += _count_chars(text[start:stop])
            frames.append(
                {
                    "units": units,
                    "chars": chars,
                    "bytes": stop,
                    "data": self._pack(text[start:stop]),
                }
            )
            start = stop
        return frames

    def seek(self, frames: Sequence[dict], units: int) -> tuple[FramePosition, int]:
        """The place after so many units, and how many code points lie before it. At most one frame is unpacked."""
        if units == 0:
            return FramePosition(0, 0), 0
        number = bisect_left(frames, units, key=itemgetter("units"))
        before = frames[number - 1] if number else {"units": 0, "chars": 0}
        content = self._open(frames[number]["data"])
        ends = self._unit_ends(content)
        wanted = units - before["units"]
        offset = int(ends[wanted - 1]) if wanted <= len(ends) else len(content)
        return FramePosition(number, offset), before["chars"] + _count_chars(
            content[:offset]
        )

    def between(
        self, data: Sequence[bytes], start: FramePosition, stop: FramePosition
    ) -> list[bytes]:
        """The frames of the text between two places. Those that neither place cuts are passed on as they are."""
        pieces = []
        for number in range(start.frame, stop.frame + (stop.offset > 0)):
            first = start.offset if number == start.frame else 0
            last = stop.offset if number == stop.frame else None
            if (first, last) == (0, None):
                pieces.append(data[number])
            elif piece := self._open(data[number])[first:last]:
                pieces.append(self._pack(piece))
        return pieces

    def split(
        self, data: Sequence[bytes], places: Sequence[FramePosition]
    ) -> list[list[bytes]]:
        """The frames before, between and after some ascending places."""
        return [
            self.between(data, *ends)
            for ends in pairwise(
                [FramePosition(0, 0), *places, FramePosition(len(data), 0)]
            )
        ]

    def literal(self, text: str) -> bytes:
        return self._pack(text.encode())

    def stream(self, data: Iterable[bytes]) -> Iterator[bytes]:
        return map(self._unpack, data)

    def sha256(self, data: Iterable[bytes]) -> str:
        digest = hashlib.sha256()
        for content in self.stream(data):
            digest.update(content)
        return digest.hexdigest()

    def _open(self, frame: bytes) -> bytes:
        if frame != self._opened[0]:
            self._opened = frame, self._unpack(frame)
        return self._opened[1]

    def _unit_ends(self, content: bytes) -> np.ndarray:
        codes = np.frombuffer(content, np.uint8)
        return (self._before.take(codes[:-1]) & self._after.take(codes[1:])).nonzero()[
            0
        ] + 1


def _find_frame_end(text: bytes, limit: int) -> int:
    """The last place up to ``limit`` that splits no code point. Bytes that are not UTF-8 may be split anywhere."""
    if limit >= len(text):
        return len(text)
    return next(
        (
            stop
            for stop in range(limit, limit - _MAX_UTF8_CHAR_BYTES, -1)
            if _CHAR_START_MASK[text[stop]]
        ),
        limit,
    )


def _count_chars(content: bytes) -> int:
    return (
        len(content)
        if content.isascii()
        else int(_CHAR_START_MASK.take(np.frombuffer(content, np.uint8)).sum())
    )
