"""Tests for SimHash fingerprints, covering masks and near-duplicate grouping."""

import random
from itertools import combinations

import pytest
import xxhash

from facetframe.llm.components import connected_components
from facetframe.llm.queries import simhash_groups
from facetframe.llm.simhash import (
    find_near_duplicate_edges,
    build_covering_masks,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.compare import assert_rows_equal, read_records
from tests.llm.corpus import ascii_lower, frame, prose, words

UINT64_MASK = 2**64 - 1


def reference_simhash(text: str | None) -> int:
    tokens = words(ascii_lower(text))
    shingles = (
        [tokens[start : start + 3] for start in range(max(len(tokens) - 2, 1))]
        if tokens
        else []
    )
    bit_strings = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            "01"[2 * column.count("1") > len(bit_strings)]
            for column in zip(*bit_strings)
        ),
        2,
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def distance(left: int, right: int) -> int:
    return ((left ^ right) & UINT64_MASK).bit_count()


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing so that edges are spread across multiple tasks."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_groups_match_brute_force(spark, corpus_dir):
    fingerprints = {
        doc["doc_id"]: reference_simhash(doc["text"])
        for doc in read_records(corpus_dir, "documents")
    }
    component_ids = reference_connected_components(
        fingerprints,
        [
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if distance(fingerprints[a], fingerprints[b]) <= 3
        ],
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", component_ids[doc_id])
        for doc_id, fingerprint in fingerprints.items()
    ]
    assert_rows_equal(simhash_groups(spark, corpus_dir), expected)


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_bit_differences_within_radius(radius):
    for fixed_bits in (0, build_covering_masks(3)[4]):
        masks = build_covering_masks(radius, fixed_bits)
        assert len(masks) == 2 ** (radius + 1) - 1
        assert all(
            mask & fixed_bits == fixed_bits and -(2**63) <= mask < 2**63
            for mask in masks
        )
        for bits in combinations(
            [1 << bit for bit in range(64) if not fixed_bits >> bit & 1], radius
        ):
            assert any(mask & sum(bits) == 0 for mask in masks)


def test_splitting_skewed_buckets_preserves_connectivity(spark, many_tasks):
    rng = random.Random(0)
    base_fingerprint = rng.getrandbits(64)
    bit_flips = [rng.sample(range(36, 64), rng.randint(2, 7)) for _ in range(300)]
    fingerprints = {
        base_fingerprint ^ sum(1 << bit for bit in bits) for bits in bit_flips
    }
    nodes = [value - 2**64 * (value >> 63) for value in fingerprints]
    pairs = [pair for pair in combinations(nodes, 2) if distance(*pair) <= 3]
    edges_df = find_near_duplicate_edges(
        frame(spark, [(node,) for node in nodes], "node bigint"),
        radius=3,
        crowded_bucket=2,
    )
    assert_rows_equal(
        connected_components(edges_df),
        reference_connected_components(
            {node for pair in pairs for node in pair}, pairs
        ).items(),
    )


def test_connected_components_of_long_path_and_large_star(spark, many_tasks):
    path = random.Random(1).sample(range(-100, 100), 200)
    edges = [*zip(path, path[1:]), *((5000, leaf) for leaf in range(1000, 1300))]
    components_df = connected_components(frame(spark, edges, "a bigint, b bigint"))
    assert_rows_equal(
        components_df,
        [
            *((node, -100) for node in path),
            *((node, 1000) for node in [*range(1000, 1300), 5000]),
        ],
    )


def test_keeps_one_document_per_group(spark):
    first, second, third = (prose(seed, 50) for seed in range(3))
    rows = [
        (2, first),
        (1, first.upper()),
        (1, first.upper()),
        (3, second),
        (None, third),
        (4, None),
        (5, " "),
    ]
    schema = "doc_id bigint, text string, component_id string, _leads int"
    docs = frame(spark, [(*row, "own", 7) for row in rows], schema)
    assert_rows_equal(
        drop_near_duplicates(docs), [(*row, "own", 7) for row in rows[2:6]]
    )


@pytest.mark.parametrize("as_if_large", [False, True])
def test_keeps_one_row_per_group_with_null_or_duplicate_keys(
    spark, request, as_if_large
):
    if as_if_large:
        request.getfixturevalue("no_broadcasts")
    texts = [prose(seed, 50) for seed in range(6)]
    retained_rows = [
        (1, texts[0]),
        (2, texts[1]),
        (2, texts[2]),
        (None, texts[3]),
        (None, texts[4]),
        (3, texts[5]),
    ]
    duplicate_rows = [
        (2, texts[0]),
        (None, texts[1]),
        *[(None, texts[3])] * 40,
        (None, texts[4].upper()),
        (3, texts[5].upper()),
    ]
    docs = frame(spark, duplicate_rows + retained_rows).selectExpr(
        "*", "map('place', monotonically_increasing_id()) AS `a.row`"
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_rows_equal(
        deduped_df.selectExpr("doc_id", "lower(text)"),
        [(doc_id, text.lower()) for doc_id, text in retained_rows],
    )


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(frame(spark, [])).count() == 0
    assert drop_near_duplicates(frame(spark, [])).count() == 0
