"""Tests comparing token ids with the tokenizer's output and vector best-fit packing with a reference implementation."""

import math
import os
import random
import zlib
from collections import defaultdict
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from facetframe.llm import token_ids
from facetframe.llm.packing import (
    DOT_PRODUCT,
    RESIDUAL_NORM,
    Resources,
    assemble_sequences,
    pack_best_fit,
    pack_pieces,
)
from facetframe.llm.queries import packed_sequences
from facetframe.llm.token_ids import ID_TYPE, CachingEncoder, tokenize_into_chunks
from tests.compare import assert_rows_equal, read_records
from tests.llm.corpus import DETERMINISTIC_SETTINGS, frame, prose

BYTE_BPE_FILE = "byte_bpe_50k.json"
FRAGMENTS = [
    *"as1'.-é語😀 \n\t\r\x0b\x1c\x85\xa0　",
    "  ",
    "'ll",
    " the",
    "<|endoftext|>",
    "<|",
    "endoftext",
    "|>",
]


def tokenizer_file(name=BYTE_BPE_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def encoders(name=BYTE_BPE_FILE) -> tuple[Tokenizer, CachingEncoder]:
    return Tokenizer.from_file(tokenizer_file(name)), CachingEncoder(
        Path(tokenizer_file(name)).read_text(encoding="utf-8")
    )


def slow_ids(text, name=BYTE_BPE_FILE) -> list[int]:
    return encoders(name)[0].encode(text or "", add_special_tokens=False).ids


def encode_texts(texts: list[bytes], name=BYTE_BPE_FILE) -> list[list[int]]:
    ids, offsets = encoders(name)[1].encode(pa.array(texts, pa.binary()))
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


def get_sequence_lengths(rows) -> list[list[int]]:
    """Return the chunk lengths in each sequence, asserting that its chunks are contiguous."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.offset, row.length or 0)):
        assert row.offset == sum(sequences[row.sequence_id])
        sequences[row.sequence_id].append(row.length or 0)
    return list(sequences.values())


def reference_best_fit(lengths, capacity, weights, rule):
    def fit_cost(residual, demand):
        terms = [
            (weight / float(limit) ** 2, *rest)
            for weight, limit, *rest in zip(weights, capacity, residual, demand)
        ]
        *_, residual_norm = accumulate(
            scale * (free - used) ** 2 for scale, free, used in terms
        )
        *_, dot_product = accumulate(scale * free * used for scale, free, used in terms)
        *_, free_norm_sq = accumulate(scale * free**2 for scale, free, _ in terms)
        return (
            residual_norm
            if rule == RESIDUAL_NORM
            else -dot_product / math.sqrt(free_norm_sq)
        )

    residuals, placements = {}, {}
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        demand = (lengths[i], 1, lengths[i] ** 2)
        feasible = [
            bin_id
            for bin_id, residual in residuals.items()
            if all(free >= used for free, used in zip(residual, demand))
        ]
        bin_id = min(
            feasible, key=lambda bin_id: fit_cost(residuals[bin_id], demand), default=i
        )
        residual = residuals.get(bin_id, capacity)
        placements[i], residuals[bin_id] = (bin_id, capacity[0] - residual[0]), [
            free - used for free, used in zip(residual, demand)
        ]
    return [placements[i] for i in range(len(lengths))]


@DETERMINISTIC_SETTINGS
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_caching_encoder_matches_tokenizer(texts):
    assert encode_texts([text.encode() for text in texts]) == list(map(slow_ids, texts))


def test_encoder_handles_cache_eviction_other_tokenizers_and_invalid_utf8(monkeypatch):
    monkeypatch.setattr(token_ids, "_REMEMBERED_BYTES", 100)
    for seed, name in enumerate([BYTE_BPE_FILE, BYTE_BPE_FILE, "word_bpe_49k.json"]):
        assert encode_texts([prose(seed, 3_000).encode(), b""], name) == [
            slow_ids(prose(seed, 3_000), name),
            [],
        ]
    # Synthetic input containing invalid UTF-8.
    assert encode_texts([b"a \xff b"]) == [slow_ids("a \N{REPLACEMENT CHARACTER} b")]


@DETERMINISTIC_SETTINGS
@given(
    st.lists(st.integers(1, 16), max_size=40),
    st.builds(Resources, st.just(16), st.integers(1, 6), st.integers(40, 256)),
    st.builds(Resources, *[st.sampled_from([0.25, 1, 4])] * 3),
    st.sampled_from([RESIDUAL_NORM, DOT_PRODUCT]),
)
def test_best_fit_matches_reference(lengths, capacity, weights, rule):
    bin_ids, offsets = pack_best_fit(
        np.array(lengths, np.int64), capacity, weights, rule
    )
    assert list(zip(bin_ids.tolist(), offsets.tolist())) == reference_best_fit(
        lengths, capacity, weights, rule
    )


def test_resource_weights_determine_sequence_assignment():
    lengths = np.array([14, 8, 7, 1])
    capacity = Resources(16, 4, 256)
    by_tokens, by_attention = (
        pack_best_fit(lengths, capacity, weights, RESIDUAL_NORM)[0]
        for weights in [(1, 0, 0), (0, 0, 1)]
    )
    assert (by_tokens.tolist(), by_attention.tolist()) == ([0, 1, 1, 1], [0, 1, 1, 0])


def test_report_packs_each_chunk_once_into_nearly_full_sequences(spark, corpus_dir):
    expected = []
    for doc in read_records(corpus_dir, "documents"):
        ids = np.array([*slow_ids(doc["text"]), 0], ID_TYPE)
        ends = range((len(ids) - 1) % 2048 + 1, len(ids) + 1, 2048)
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            expected.append(
                (
                    doc["doc_id"],
                    chunk_index,
                    start,
                    end - start,
                    zlib.crc32(ids[start:end].tobytes()),
                )
            )
    report_df = packed_sequences(spark, corpus_dir)
    assert_rows_equal(report_df.drop("sequence_id", "offset"), expected)
    sizes = list(map(sum, get_sequence_lengths(report_df.collect())))
    assert max(sizes) <= 2048 and len(sizes) <= 1.002 * sum(sizes) / 2048 + 1


@pytest.mark.parametrize("rule", [RESIDUAL_NORM, DOT_PRODUCT])
def test_capacity_limits_hold_in_every_group(spark, rule):
    rng = random.Random(0)
    capacity = Resources(tokens=100, documents=5, attention=3_000)
    lengths = [int(rng.expovariate(1 / 20)) + 1 for _ in range(2_000)] + [7] * 1_000
    chunks_df = frame(spark, [(length,) for length in lengths], "length bigint")
    packed_df = pack_pieces(
        chunks_df, capacity, weights=Resources(1, 1, 1), rule=rule, pieces_per_group=500
    )
    sequences = get_sequence_lengths(packed_df.collect())
    assert sorted(length for seq in sequences for length in seq) == sorted(lengths)
    usage = [
        (sum(seq), len(seq), sum(length**2 for length in seq))
        for seq in sequences
        if len(seq) > 1
    ]
    assert tuple(map(max, zip(*usage))) == capacity


def test_documents_round_trip_through_packed_sequences(spark):
    rows = [
        *[(1, prose(1, 30))] * 2,
        (None, prose(2, 500)),
        (2, None),
        (3, ""),
        (4, "a<|endoftext|>b"),
    ]
    docs = frame(
        spark,
        [(*row, "own", "own") for row in rows],
        "doc_id bigint, text string, key string, ids string",
    )
    packed_df = pack_pieces(
        tokenize_into_chunks(docs, tokenizer_file(), max_tokens=64, end_id=0),
        Resources(64, 3, 64**2),
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    expected_ids = {doc_id: [*slow_ids(text), 0] for doc_id, text in rows}
    chunks = packed_df.collect()
    assert sum(chunk.length for chunk in chunks) == sum(
        len(expected_ids[doc_id]) for doc_id, _ in rows
    )
    for chunk in chunks:
        sequence = sequences[chunk.sequence_id]
        assert chunk.offset in accumulate(sequence.lengths, initial=0)
        stored_ids = np.frombuffer(sequence.ids, ID_TYPE)[chunk.offset :][
            : chunk.length
        ]
        assert (
            stored_ids.tolist()
            == expected_ids[chunk.doc_id][chunk.start :][: chunk.length]
        )


def test_edge_case_inputs(spark):
    rows = [(length, "own", "own", "old") for length in (None, 0, 5, 5, 99)]
    chunks_df = frame(
        spark, rows, "length int, _row string, _group string, offset string"
    )
    packed_df = pack_pieces(chunks_df, Resources(10, 4, 100))
    assert_rows_equal(
        packed_df.select("length", "_row", "_group"), [row[:3] for row in rows]
    )
    assert sorted(map(sorted, get_sequence_lengths(packed_df.collect()))) == [
        [0, 0, 5, 5],
        [99],
    ]
    empty_df = tokenize_into_chunks(
        frame(spark, []), tokenizer_file(), max_tokens=8, end_id=0
    )
    assert (
        assemble_sequences(pack_pieces(empty_df, Resources(8, 8, 64))).collect() == []
    )
