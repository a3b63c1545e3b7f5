"""Tests for PII detection and redaction. All names, addresses and numbers here are synthetic."""

import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from facetframe.llm import crf, pii, word_shapes
from facetframe.llm.crf import LinearChainCRF, Sequences
from facetframe.llm.pii import (
    find_personal_data,
    find_pattern_spans,
    redact_personal_data,
    predict_spans,
    train_tagger,
)
from facetframe.llm.pii_examples import EXAMPLE_SCHEMA, generate_synthetic_examples
from facetframe.llm.queries import personal_data
from tests.compare import assert_rows_equal, read_records
from tests.llm.corpus import DETERMINISTIC_SETTINGS, frame, sha256


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(digits: list[int]) -> bool:
    return (
        sum(digits[::-2]) + sum(2 * n - 9 * (n > 4) for n in digits[-2::-2])
    ) % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda text: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda text: 12 <= len(extract_digits(text)) <= 19
        and passes_luhn(extract_digits(text)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_pii_spans(text: str) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark) -> LinearChainCRF:
    return train_tagger(generate_synthetic_examples(spark))


FRAGMENT_STRATEGY = st.sampled_from(
    [*"a@. -+(é", "a@b.c", "1.2", "256", "0255", "0000", "+1 555"]
)


@DETERMINISTIC_SETTINGS
@given(st.lists(FRAGMENT_STRATEGY, max_size=25).map("".join))
def test_linear_time_patterns_match_reference(text):
    assert find_pattern_spans(text) == reference_pii_spans(text)


def test_viterbi_and_forward_backward_match_brute_force():
    rng = np.random.default_rng(0)
    model = LinearChainCRF(rng.normal(size=(9, 3)), rng.normal(size=(3, 3)))
    lengths = np.array([2, 5, 1, 4, 5])
    sequences = Sequences(rng.integers(9, size=(2, lengths.sum())), lengths)
    best_labels, marginals = [], []
    for emissions in np.split(
        model.weights[sequences.features].sum(axis=0), np.cumsum(lengths)[:-1]
    ):
        paths = np.array(list(product(range(3), repeat=len(emissions))))
        path_scores = emissions[np.arange(len(emissions)), paths].sum(axis=1)
        path_scores += model.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        best_labels += paths[path_scores.argmax()].tolist()
        marginals.append(
            np.tensordot(
                np.exp(path_scores) / np.exp(path_scores).sum(), np.eye(3)[paths], 1
            )
        )
    assert model.decode(sequences).tolist() == best_labels
    assert model.expectations(sequences)[0] == pytest.approx(np.concatenate(marginals))


def test_held_out_accuracy(spark, tagger):
    examples = generate_synthetic_examples(spark, count=1500, seed=1).collect()
    expected = {
        (i, *span) for i, example in enumerate(examples) for span in example.spans
    }
    predictions = predict_spans([example.text for example in examples], tagger)
    actual = {(i, *span) for i, spans in enumerate(predictions) for span in spans}
    assert len(actual & expected) >= 0.95 * max(len(actual), len(expected))


def test_report_matches_reference_and_does_not_flag_plain_prose(spark, corpus_dir):
    report = {row.doc_id: row for row in personal_data(spark, corpus_dir).collect()}
    for doc in read_records(corpus_dir, "documents"):
        text, row = doc["text"] or "", report.pop(doc["doc_id"])
        spans = sorted(reference_pii_spans(text), key=lambda span: span[1])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        counts = [sum(kind == span[0] for span in spans) for kind in REFERENCE_PATTERNS]
        assert list(row[1:6]) == [*counts, sha256(",".join(serialized_spans))]
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert re.search("[0-9@]", text) or not row.spans
    assert not report


def test_redaction(spark, tagger):
    cases = {
        "😀 Write to jo@mail.example.org, or to kim at example dot com.": "😀 Write to [EMAIL], or to [MAILBOX].",
        "Ask Dr. Alex Doe at 12 Sample Street\non (555) 010-2345.": "Ask Dr. [PERSON] at [ADDRESS]\non [TELEPHONE].",
        "Cards 4111111111111111 and 4111111111111112 from 192.0.2.7": "Cards [CARD] and [ACCOUNT] from [IP]",
        "Both at once: +15550102345@example.com here": "Both at once: [EMAIL] here",
        "Version 2.0 of 2024-03-01 costs $12.50.": "Version 2.0 of 2024-03-01 costs $12.50.",
        "": "",
        None: None,
    }
    redacted_df = redact_personal_data(frame(spark, list(enumerate(cases))), tagger)
    assert_rows_equal(redacted_df, enumerate(cases.values()))


def test_very_long_texts(spark, tagger):
    texts = [
        f"{filler} jo@example.org"
        for filler in ("word " * 20_000, "x" * 3_000_000, "7" * 500_000 + ".1.1.1 and")
    ]
    rows = find_personal_data(frame(spark, list(enumerate(texts))), tagger).collect()
    assert all(
        tuple(row.spans[-1]) == ("email", len(row.text) - 14, len(row.text))
        for row in rows
    )


def test_spans_are_not_dropped_or_duplicated_at_chunk_boundaries(tagger):
    text = "you may ring us on (555) 010-2345 today " * 5000
    (spans,) = predict_spans([text], tagger)
    assert spans == [
        ("telephone", 19 + start, 33 + start) for start in range(0, len(text), 40)
    ]


def reference_viterbi(model: LinearChainCRF, features: np.ndarray) -> list[int]:
    emissions, transitions = (
        np.rint(4096 * x).astype(int)
        for x in (sum(model.weights[features]), model.transitions)
    )
    best_scores, backpointers = emissions[0], []
    for scores in emissions[1:]:
        backpointers.append((best_scores[:, None] + transitions).argmax(axis=0))
        best_scores = (best_scores[:, None] + transitions).max(axis=0) + scores
    path = [best_scores.argmax()]
    for prev_labels in reversed(backpointers):
        path.append(prev_labels[path[-1]])
    return path[::-1]


def test_long_line_decoding_is_independent_of_chunk_size(spark, tagger, monkeypatch):
    line = " ".join(
        row.text
        for row in generate_synthetic_examples(spark, count=1500, seed=2).collect()
    ).replace("\n", " ")
    sequences = word_shapes.tokenize(line).lines()
    assert len(sequences.lengths) == 1 and len(line) > 100_000
    assert tagger.decode(sequences).tolist() == reference_viterbi(
        tagger, sequences.features
    )

    expected = predict_spans([line, "", line[:9_000]], tagger)
    monkeypatch.setattr(crf, "_STRETCH_TOKENS", 3)
    monkeypatch.setattr(pii, "_TOKENS_PER_STEP", 101)
    monkeypatch.setattr(word_shapes, "_CHARS_PER_STEP", 333)
    assert predict_spans([line, "", line[:9_000]], tagger) == expected


def test_single_token_can_determine_labels_across_chunks():
    sticky_crf = LinearChainCRF(
        np.array([[0.0, 0.0], [0.0, 1.0]]), np.array([[0.0, -9.0], [-9.0, 0.0]])
    )
    for signal_index in (0, 2_999):
        features = (np.arange(3_000) == signal_index).astype(int)[None]
        assert sticky_crf.decode(Sequences(features, np.array([3_000]))).all()


def test_edge_case_inputs(spark):
    untrained = train_tagger(
        frame(
            spark,
            [(None, None), ("", [{"kind": None, "start": 0, "end": 1}])],
            EXAMPLE_SCHEMA,
        )
    )
    docs = frame(
        spark,
        [(None, "192.0.2.7 (555) 010-2345", "old")] * 2,
        "doc_id bigint, text string, spans string",
    )
    assert_rows_equal(
        find_personal_data(docs, untrained).select("spans"), [([("ip", 0, 9)],)] * 2
    )
    assert find_personal_data(frame(spark, []), untrained).collect() == []
    with pytest.raises(ValueError, match="unknown kind"):
        train_tagger(
            frame(
                spark, [("a", [{"kind": "pet", "start": 0, "end": 1}])], EXAMPLE_SCHEMA
            )
        )
