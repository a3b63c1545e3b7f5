"""Detect and redact personally identifiable information (PII).

A conditional random field (CRF) over word-shape features tags the tokens of each line with the :data:`TAGGED_KINDS`.
This detects PII with no strict format: obfuscated email addresses, national phone numbers, mistyped card numbers and
names with titles. Strict regexes for the :data:`PATTERN_KINDS` guarantee baseline coverage regardless of the model's
training data. No shuffle is required.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, xxhash64
from pyspark.sql.pandas.types import from_arrow_type

from facetframe.collection import quoted
from facetframe.llm.arrays import is_run_start, slice_by_size
from facetframe.llm.columns import bytes_of, text_of
from facetframe.llm.crf import LinearChainCRF, Sequences, fit_crf
from facetframe.llm.word_shapes import FEATURE_BITS, Tokens, tokenize

PATTERN_KINDS = ("email", "ip", "card", "phone")
TAGGED_KINDS = ("mailbox", "telephone", "host", "account", "person", "address")

# BIO encoding: label 0 is non-PII (O). Each kind has an odd label for a span's first token (B) and an even one for the rest (I).
_N_LABELS = 1 + 2 * len(TAGGED_KINDS)
_SPANS = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)
_CHARS_PER_STEP = 1 << 19
_TOKENS_PER_STEP = 1 << 17
_EXAMPLES_PER_STEP = 100

# The first two patterns also consume runs that are not a full match, which keeps the search linear on long runs.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP = re.compile(r"[0-9]+((?:\.[0-9]+){3})?")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")


class Span(NamedTuple):
    """A PII span of one kind, covering the code point range ``[start, end)``."""

    kind: str
    start: int
    end: int


def train_tagger(
    examples: DataFrame, *, max_examples: int = 20_000, epochs: int = 6
) -> LinearChainCRF:
    """Fit the tagger on short texts annotated with ``spans`` (structs of ``kind``, ``start`` and ``end``).

    At most ``max_examples`` rows are used, sampled by hash. Null texts and span arrays are treated as empty, spans
    with a null field are ignored, and an unknown kind raises ``ValueError``. A model trained on empty input predicts
    no spans.
    """
    examples_df = examples.select(text_of("text").alias("text"), "spans")
    sample = (
        examples_df.orderBy(xxhash64("text", "spans")).limit(max_examples).collect()
    )
    batches = [
        _build_training_batch(sample[i : i + _EXAMPLES_PER_STEP])
        for i in range(0, len(sample), _EXAMPLES_PER_STEP)
    ]
    return fit_crf(
        [batch for batch in batches if len(batch[1])],
        1 << FEATURE_BITS,
        _N_LABELS,
        epochs,
    )


def find_personal_data(
    docs: DataFrame, tagger: LinearChainCRF, *, text: str = "text"
) -> DataFrame:
    """Add a ``spans`` column of ``kind``, ``start`` and ``end`` structs, sorted by start and then by kind.

    Regex matches are always included, and matches of different kinds may overlap. A span predicted by the tagger is
    included only if it contains an alphanumeric character that no regex match covers.

    Null texts are treated as empty and have no spans. Texts are never truncated. Rows are processed independently, so
    duplicates are preserved and empty input returns an empty DataFrame. Other columns pass through, but an existing
    ``spans`` column is overwritten.
    """

    @arrow_udf(from_arrow_type(_SPANS))
    def detect_pii(texts: pa.Array) -> pa.Array:
        return pa.array([spans for _, spans in _iter_text_spans(texts, tagger)], _SPANS)

    return docs.withColumn("spans", detect_pii(bytes_of(text)))


def redact_personal_data(
    docs: DataFrame, tagger: LinearChainCRF, *, text: str = "text"
) -> DataFrame:
    """Replace each span detected by :func:`find_personal_data` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged. Texts without spans (including nulls) and all other columns are left unchanged.
    """

    @arrow_udf("string")
    def redact_pii(texts: pa.Array) -> pa.Array:
        redacted = [
            _redact_spans(spans, text) if spans else None
            for text, spans in _iter_text_spans(texts, tagger)
        ]
        return pa.array(redacted, pa.string())

    return docs.withColumn(
        text, coalesce(redact_pii(bytes_of(text)), quoted(text).cast("string"))
    )


def find_pattern_spans(text: str) -> list[Span]:
    """Return, for each kind, the leftmost non-overlapping regex matches that pass its validation."""
    matches = (
        [("email", match) for match in _EMAIL.finditer(text) if match[1]]
        if "@" in text
        else []
    )
    if _DIGIT.search(text):
        matches += [
            ("ip", match)
            for match in _IP.finditer(text)
            if match[1] and _are_valid_octets(match[0].split("."))
        ]
        matches += [
            ("card", match)
            for match in _CARD.finditer(text)
            if _is_card_number(_DIGIT.findall(match[0]))
        ]
        matches += [
            ("phone", match)
            for match in _PHONE.finditer(text)
            if 9 <= len(_DIGIT.findall(match[0])) <= 15
        ]
    return [Span(kind, *match.span()) for kind, match in matches]


def predict_spans(texts: Sequence[str], tagger: LinearChainCRF) -> list[list[Span]]:
    """Return the predicted spans for each text. Lines are tagged in full, and spans never cross a line break."""
    tokens = tokenize("\n".join(texts))
    offsets = _compute_text_offsets(texts)
    labels = _decode_labels(tokens, tagger)
    is_start = (
        is_run_start((labels + 1) // 2)
        | (labels % 2 == 1)
        | np.roll(tokens.ends_line, 1)
    )
    first_idx = np.flatnonzero(is_start & (labels > 0))
    last_idx = np.flatnonzero(np.roll(is_start, -1) & (labels > 0))
    rows = np.searchsorted(offsets, tokens.starts[first_idx], side="right") - 1
    predictions = np.stack(
        [
            rows,
            labels[first_idx],
            tokens.starts[first_idx] - offsets[rows],
            tokens.ends[last_idx] - offsets[rows],
        ]
    )
    spans = [[] for _ in texts]
    for row, label, start, end in predictions.T.tolist():
        spans[row].append(Span(TAGGED_KINDS[(label - 1) // 2], start, end))
    return spans


def _decode_labels(tokens: Tokens, tagger: LinearChainCRF) -> np.ndarray:
    """Decode labels in bounded chunks, propagating scores forward and labels backward across chunk boundaries."""
    chunks = [
        slice(start, start + _TOKENS_PER_STEP)
        for start in range(0, len(tokens.starts), _TOKENS_PER_STEP)
    ]
    initial_scores = [None]
    for chunk in chunks[:-1]:
        line_continues = not tokens.ends_line[chunk.stop - 1]
        initial_scores.append(
            tagger.carried_scores(tokens.lines(chunk), initial_scores[-1])
            if line_continues
            else None
        )
    labels = np.empty(len(tokens.starts), np.int8)
    next_label = None
    for chunk, scores in reversed(list(zip(chunks, initial_scores))):
        labels[chunk] = tagger.decode(tokens.lines(chunk), scores, next_label)
        next_label = None if scores is None else labels[chunk.start]
    return labels


def _iter_text_spans(
    texts: pa.Array, tagger: LinearChainCRF
) -> Iterator[tuple[str, list[Span]]]:
    for chunk in slice_by_size(pc.binary_length(texts).to_numpy(), _CHARS_PER_STEP):
        decoded = [text.decode(errors="replace") for text in texts[chunk].to_pylist()]
        for text, tagged in zip(decoded, predict_spans(decoded, tagger)):
            yield text, _merge_spans(text, find_pattern_spans(text), tagged)


def _merge_spans(
    text: str, pattern_spans: list[Span], tagged: list[Span]
) -> list[Span]:
    if pattern_spans and tagged:
        covered = {pos for span in pattern_spans for pos in range(span.start, span.end)}
        tagged = [
            span
            for span in tagged
            if any(
                pos not in covered and text[pos].isalnum()
                for pos in range(span.start, span.end)
            )
        ]
    # The sort is stable, so spans with the same start stay ordered by kind.
    return sorted(pattern_spans + tagged, key=lambda span: span.start)


def _redact_spans(spans: list[Span], text: str) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]


def _build_training_batch(
    examples: Sequence[tuple[str, list | None]],
) -> tuple[Sequences, np.ndarray]:
    texts = [text for text, _ in examples]
    tokens = tokenize("\n".join(texts))
    labels = np.zeros(len(tokens.starts), np.int8)
    for offset, (text, spans) in zip(_compute_text_offsets(texts), examples):
        for span in (span for span in spans or () if span and None not in tuple(span)):
            if span.kind not in TAGGED_KINDS:
                raise ValueError(
                    f"unknown kind {span.kind!r}; choose from {', '.join(TAGGED_KINDS)}"
                )
            start, stop = np.searchsorted(
                tokens.starts, offset + np.clip([span.start, span.end], 0, len(text))
            )
            labels[start:stop] = 2 * TAGGED_KINDS.index(span.kind) + 1
            labels[start + 1 : stop] += 1
    return tokens.lines(), labels


def _compute_text_offsets(texts: Sequence[str]) -> np.ndarray:
    """Return the start offset of each text in the newline-joined string."""
    return np.cumsum([0, *(len(text) + 1 for text in texts[:-1])])


def _are_valid_octets(octets: list[str]) -> bool:
    return all(
        len(digits := octet.lstrip("0")) < 3 or (len(digits) == 3 and digits <= "255")
        for octet in octets
    )


def _is_card_number(digits: list[str]) -> bool:
    """Return whether there are 12 to 19 digits with a valid Luhn checksum."""
    if not 12 <= len(digits) <= 19:
        return False
    return (
        sum(
            sum(divmod(int(digit) << pos % 2, 10))
            for pos, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )
