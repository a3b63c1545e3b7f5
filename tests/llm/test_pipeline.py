"""Tests for the pipeline stages, from raw documents to the mixed corpus."""

import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from corpus_pipeline import STAGES, run
from facetframe.llm.pii import find_pattern_spans
from tests.compare import read_records
from tests.llm.corpus import frame, prose, words

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def test_every_stage_takes_effect(spark, sample_dir, tmp_path):
    mixed = run(spark, sample_dir, str(tmp_path)).collect()
    raw = read_records(sample_dir, "documents")
    filtered, deduped, decontaminated, redacted = (
        pq.read_table(tmp_path / name).to_pylist() for name, _ in STAGES[:-1]
    )

    for before, after in (
        (raw, filtered),
        (filtered, deduped),
        (deduped, decontaminated),
    ):
        assert {tuple(doc.items()) for doc in after} < {
            tuple(doc.items()) for doc in before
        }
        assert len(after) > 0.75 * len(before)
    assert len({doc["text"] for doc in deduped}) == len(deduped)
    for item in read_records(sample_dir, "benchmark"):
        matching_texts = [
            doc["text"] for doc in decontaminated if item["text"] in doc["text"]
        ]
        assert all(
            20 * len(words(item["text"])) < len(words(text)) for text in matching_texts
        )

    assert {doc["doc_id"] for doc in redacted} == {
        doc["doc_id"] for doc in decontaminated
    }
    assert any(find_pattern_spans(doc["text"]) for doc in decontaminated)
    assert all(
        not find_pattern_spans(doc["text"]) and doc["n_chars"] == len(doc["text"])
        for doc in redacted
    )
    tokens = {
        token
        for doc in decontaminated
        for token in re.findall(r'token = "(\w{40})"', doc["text"], re.IGNORECASE)
    }
    assert tokens and not any(
        token[:12] in doc["text"] for doc in redacted for token in tokens
    )

    assert {row.text for row in mixed} < {doc["text"] for doc in redacted}
    assert (
        len({(row.doc_id, row.epoch) for row in mixed})
        == len(mixed)
        > len({row.doc_id for row in mixed})
    )
    total_words = sum(len(words(doc["text"])) for doc in redacted)
    assert sum(len(words(row.text)) for row in mixed) == pytest.approx(
        total_words, rel=0.02
    )


@pytest.mark.parametrize(
    ("stage", "ids"),
    list(
        zip(
            STAGES,
            [
                [1, 1, None],
                [1, 2, None],
                [1, 1, 2, 3, None],
                [1, 1, 2, 3, None],
                [1, 1, None],
            ],
        )
    ),
    ids=[name for name, _ in STAGES],
)
def test_stage_handles_edge_case_rows(spark, odd_corpus_dir, stage, ids):
    rows = [*[(1, prose(7, 90))] * 2, (2, None), (3, ""), (None, prose(8, 40_000))]
    conflicting_cols = [
        "kept",
        "row",
        "size",
        "contaminated",
        "spans",
        "component_id",
        "copies",
    ]
    schema = ", ".join(
        [DOCUMENTS_SCHEMA, *(f"{name} string" for name in conflicting_cols)]
    )
    docs = frame(
        spark, [(*row, None, None, None, *conflicting_cols) for row in rows], schema
    )
    result_df = stage[1](spark, docs, odd_corpus_dir)
    assert result_df.drop("epoch").columns == docs.columns
    output_rows = result_df.select("doc_id", *conflicting_cols).collect()
    assert sorted(map(tuple, output_rows), key=str) == [
        (doc_id, *conflicting_cols) for doc_id in ids
    ]


def test_mix_overwrites_existing_epoch_column(spark, odd_corpus_dir):
    docs = frame(
        spark,
        [(1, prose(7, 90), None, None, None, "own")],
        f"{DOCUMENTS_SCHEMA}, epoch string",
    )
    mixed_df = corpus_pipeline.mix(spark, docs, odd_corpus_dir)
    assert mixed_df.columns == docs.columns and [
        row.epoch for row in mixed_df.collect()
    ] == [1]


def test_failed_run_resumes_after_last_completed_stage(
    spark, odd_corpus_dir, tmp_path, monkeypatch
):
    conditions = [
        "doc_id > 0",
        "raise_error('stopped by the test') IS NULL",
        "doc_id < 6",
        "true",
    ]
    stages = [
        (name, lambda _, docs, __: docs.where(conditions.pop(0)))
        for name in ("first", "second", "third")
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    with pytest.raises(Exception, match="stopped by the test"):
        run(spark, odd_corpus_dir, str(tmp_path))
    for _ in range(2):
        assert sorted(
            row.doc_id for row in run(spark, odd_corpus_dir, str(tmp_path)).collect()
        ) == [2, 5]
    assert not conditions


def test_empty_corpus(spark, odd_corpus_dir, tmp_path):
    for name in ("documents.parquet", "benchmark.parquet"):
        pq.write_table(
            pa.Table.from_pylist([], pq.read_schema(f"{odd_corpus_dir}/{name}")),
            tmp_path / name,
        )
    assert run(spark, str(tmp_path)).collect() == []
