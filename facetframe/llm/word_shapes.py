"""Vectorized tokenization and word-shape feature extraction.

A token is a run of letters and digits, or any other single non-whitespace character. Its shape encodes its character
classes, its length and whether it is directly adjacent to the previous token. Years, numbers with a leading zero and
a few cue words have dedicated shapes. No other lexical features are used.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np

from facetframe.llm.arrays import sliding_uint64
from facetframe.llm.crf import Sequences

FEATURE_BITS = 17

# Words of at most eight ASCII letters that suggest PII. All words in a group share one shape.
CUE_WORDS = {
    "at": ("at",),
    "dot": ("dot",),
    "domain": ("com", "org", "net", "edu", "info"),
    "title": ("mr", "mrs", "ms", "dr", "prof", "mme", "herr", "frau", "sr", "sra"),
    "street": ("street", "road", "avenue", "lane", "drive"),
    "rue": ("rue", "calle", "avenida"),
    "call": ("call", "phone", "tel", "mobile", "fax"),
    "count": ("order", "isbn", "version", "page", "total", "build"),
}

_LOWER, _UPPER, _DIGIT, _PAST_F, _MARK, _NEWLINE = (1 << bit for bit in range(6))
_ALPHANUMERIC = _LOWER | _UPPER | _DIGIT
_LONGEST_NUMBER, _LONGEST_WORD = 24, 2
_MARK_SHAPES = 1 << 10
_CUE_SHAPES = 1 << 11
_LEADING_ZERO = 1 << 12
_YEAR_SHAPE = 1 << 13
_REACH = 2
_CHARS_PER_STEP = 1 << 19
_BETWEEN_TOKENS = re.compile(r"[\x00-/:-@\[-`{-\x7F\u3000-\u3002]|\Z")
# Feature templates: each is an n-gram of token shapes, given as (start offset from the current token, length).
_STRETCHES = (
    (0, 0),
    (-2, 1),
    (-1, 1),
    (0, 1),
    (1, 1),
    (2, 1),
    (-1, 2),
    (0, 2),
    (-2, 3),
    (-1, 3),
    (0, 3),
    (-2, 5),
)
_MULTIPLIER = np.uint32(0x9E3779B1)


def _classify_char(character: str) -> int:
    if character.isalpha():
        return (_UPPER if character.isupper() else _LOWER) | (
            0 if character in "abcdefABCDEF" else _PAST_F
        )
    if character.isspace():
        return _NEWLINE if character == "\n" else 0
    return _DIGIT if character.isdigit() else _MARK


_CLASSES = np.array([_classify_char(chr(code)) for code in range(1 << 16)], np.uint8)
_CUE_KEYS, _CUE_GROUPS = np.array(
    sorted(
        (int.from_bytes(word.encode(), "little"), group)
        for group, words in enumerate(CUE_WORDS.values())
        for word in words
    ),
    np.uint64,
).T
_KEY_MASKS = np.array([256**length - 1 for length in range(9)] + [0], np.uint64)


class Tokens(NamedTuple):
    """Token start and end offsets (in code points), shapes and end-of-line flags."""

    starts: np.ndarray
    ends: np.ndarray
    shapes: np.ndarray
    ends_line: np.ndarray

    def lines(self, part: slice = slice(None)) -> Sequences:
        """Return the features of the tokens in the slice ``part``, with one sequence per full or partial line."""
        start, stop, _ = part.indices(len(self.starts))
        context = slice(max(start - _REACH, 0), stop + _REACH)
        features = _hash_context_features(
            self.shapes[context], self._line_lengths(context)
        )
        return Sequences(
            features[:, start - context.start : stop - context.start],
            self._line_lengths(part),
        )

    def _line_lengths(self, part: slice) -> np.ndarray:
        is_last = self.ends_line[part].copy()
        is_last[-1:] = True
        return np.diff(np.flatnonzero(is_last), prepend=-1)


def tokenize(text: str) -> Tokens:
    """Tokenize a text. Features never cross a line break, so multiple texts can be joined with newlines."""
    chunks, start = [], 0
    while start < len(text) or not chunks:
        stop = _BETWEEN_TOKENS.search(text, start + _CHARS_PER_STEP).end()
        chunks.append(_tokenize_chunk(text[start:stop], start))
        start = stop
    starts, ends, shapes, line_breaks = map(np.concatenate, zip(*chunks))
    ends_line = (
        np.diff(np.searchsorted(line_breaks, starts), append=len(line_breaks) + 1) > 0
    )
    return Tokens(starts, ends, shapes << 1 | (starts == np.roll(ends, 1)), ends_line)


def _tokenize_chunk(chunk: str, offset: int) -> tuple[np.ndarray, ...]:
    codes = np.frombuffer(f"{chunk} ".encode("utf-32-le"), "<u4")
    classes = _CLASSES.take(codes, mode="clip")
    is_alphanumeric = (classes & _ALPHANUMERIC) > 0
    is_punctuation = classes == _MARK
    starts = np.flatnonzero(
        is_punctuation | (is_alphanumeric & ~np.roll(is_alphanumeric, 1))
    )
    ends = (
        np.flatnonzero(
            is_punctuation | (is_alphanumeric & ~np.roll(is_alphanumeric, -1))
        )
        + 1
    )
    shapes = _compute_shapes(
        codes, starts, ends, np.bitwise_or.reduceat(classes, starts)
    )
    return (
        starts + offset,
        ends + offset,
        shapes,
        np.flatnonzero(classes == _NEWLINE) + offset,
    )


def _compute_shapes(
    codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, class_flags: np.ndarray
) -> np.ndarray:
    lengths = ends - starts
    has_digit = (class_flags & _DIGIT) > 0
    shape_flags = class_flags & np.where(
        has_digit, np.uint8(_ALPHANUMERIC | _PAST_F), np.uint8(_ALPHANUMERIC)
    )
    capped_lengths = np.minimum(
        lengths, np.where(has_digit, _LONGEST_NUMBER, _LONGEST_WORD)
    ).astype(np.uint32)
    shapes = (
        capped_lengths << 5
        | (_CLASSES.take(codes[starts], mode="clip") & _UPPER) << 3
        | shape_flags
    )

    punctuation_indices = np.flatnonzero(class_flags & _MARK)
    shapes[punctuation_indices] = _MARK_SHAPES + np.minimum(
        codes[starts[punctuation_indices]], 128
    )
    number_indices = np.flatnonzero(shape_flags == _DIGIT)
    first_two_digits = (
        10 * codes[starts[number_indices]]
        + codes[starts[number_indices] + 1]
        - 11 * ord("0")
    )
    shapes[number_indices[codes[starts[number_indices]] == ord("0")]] += _LEADING_ZERO
    shapes[
        number_indices[
            (lengths[number_indices] == 4) & np.isin(first_two_digits, (19, 20))
        ]
    ] = _YEAR_SHAPE
    lowercased = np.minimum(codes, 255).astype(np.uint8) | 0x20
    keys = sliding_uint64(lowercased)[starts] & _KEY_MASKS.take(lengths, mode="clip")
    insertion_points = np.searchsorted(_CUE_KEYS[:-1], keys)
    cue_indices = np.flatnonzero(_CUE_KEYS[insertion_points] == keys)
    shapes[cue_indices] = _CUE_SHAPES + _CUE_GROUPS[insertion_points[cue_indices]]
    return shapes


def _hash_context_features(shapes: np.ndarray, line_lengths: np.ndarray) -> np.ndarray:
    """Hash the shape n-grams around each token, padding with zero shapes at line boundaries."""
    positions = np.arange(len(shapes)) + _REACH * np.repeat(
        np.arange(len(line_lengths)), line_lengths
    )
    padded = np.zeros(len(shapes) + _REACH * (len(line_lengths) + 2), np.uint32)
    padded[positions + _REACH] = shapes
    hashes = [np.zeros(len(padded) + 1, np.uint32)]
    for length in range(2 * _REACH + 1):
        mixed = (hashes[-1][:-1] + padded[length:] + 1) * _MULTIPLIER
        hashes.append(mixed ^ mixed >> 15)
    features = np.empty((len(_STRETCHES), len(shapes)), np.uint32)
    for template_index, (offset, length) in enumerate(_STRETCHES):
        features[template_index] = (
            hashes[length][_REACH + offset :].take(positions) + template_index
        ) * _MULTIPLIER >> 32 - FEATURE_BITS
    return features
