"""Near-duplicate detection using SimHash fingerprints and covering locality-sensitive hashing (LSH).

The masks follow Pagh, *Locality-sensitive hashing without false negatives* (2016): for any two fingerprints that
differ in at most ``radius`` bits, some mask excludes all of those bits, so the two collide in that mask's hash table.

Identical fingerprints are deduplicated before comparison. Hot buckets are split recursively on the bits their mask
excluded, which bounds bucket size without losing any match. Buckets emit node-to-root edges rather than all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    md5,
    min_by,
    size,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from facetframe.collection import quoted
from facetframe.llm.arrays import ranges, slice_by_size
from facetframe.llm.columns import bytes_of, unique_column_name
from facetframe.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    find_component_roots,
)
from facetframe.operators.joins import LookupTable
from facetframe.scratch import checkpoint

FINGERPRINT_BITS = 64
MAX_RADIUS = 4
"""Each extra bit of radius doubles the number of masks. Above this, 64 bits are too few to split a hot bucket."""

_SEED = 42
_HOT_BUCKET_THRESHOLD = 1024
_HASHES_PER_BATCH = 1 << 15
_COMPARISONS_PER_BATCH = 1 << 20
# If a mask excludes at most this many bits, each of its buckets holds at most 32,768 distinct fingerprints.
_FREE_BITS_THRESHOLD = 15


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    radius: int = 3,
    crowded_bucket: int = _HOT_BUCKET_THRESHOLD,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` (bigint) and ``component_id``, the minimum key in its component.

    Documents are connected if the Hamming distance between their fingerprints is at most ``radius``. Buckets larger
    than ``crowded_bucket`` are split; this threshold never affects the result.

    Null texts and texts without words have fingerprint 0 and are matched like any other. Texts are never truncated.
    Duplicate rows each produce an output row, and sharing a key does not connect rows. Rows with a null key are
    matched but never supply the component ID. Empty input gives empty output, and other columns are ignored.
    """
    components_df = _with_component_ids(
        docs, quoted(key), text, shingle_words, radius, crowded_bucket
    )
    return components_df.select(
        col("id").alias(key),
        col("node").alias("fingerprint"),
        coalesce("first_id", "id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    radius: int = 3,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one unmodified row per :func:`find_near_duplicate_groups` group: the one with the minimum key.

    Keys may be duplicated or null, and nulls sort last. Ties on the minimum key are broken by a digest of the text,
    then by a hash of the whole row. Empty input gives empty output.
    """
    digest = unhex(md5(bytes_of(text)))
    row_id = struct(
        quoted(key).isNull().alias("is_last"),
        quoted(key).alias("key"),
        digest.alias("digest"),
    )
    members_df = _with_component_ids(
        docs, row_id, text, shingle_words, radius, _HOT_BUCKET_THRESHOLD
    ).dropna(subset="first_id")
    id_counts_df = members_df.groupBy(
        "id", (col("id") == col("first_id")).alias("leads")
    ).count()

    id_col = unique_column_name(docs, "identity")
    is_canonical_col = unique_column_name(docs, "leads")
    duplicate_lookup = LookupTable(
        id_counts_df.where(~col("leads") | (col("count") > 1))
        .drop("count")
        .toDF(id_col, is_canonical_col),
        [id_col],
    )
    flagged_df = duplicate_lookup.join(docs.withColumn(id_col, row_id), "left")
    deduplicated_df = flagged_df.where(col(is_canonical_col).isNull()).drop(
        id_col, is_canonical_col
    )
    if duplicate_lookup.table.where(is_canonical_col).isEmpty():
        return deduplicated_df
    row = struct(*map(quoted, docs.columns))
    canonical_row = min_by(row, xxhash64(to_json(row, {"timeZone": "UTC"})))
    return deduplicated_df.union(
        flagged_df.where(is_canonical_col)
        .groupBy(id_col)
        .agg(canonical_row.alias("row"))
        .select("row.*")
    )


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Return a text's SimHash as a signed integer: the bits set in more than half of its shingles' XXH64 hashes.

    Only A-Z are lowercased. A text with fewer than ``shingle_words`` words is treated as a single shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def build_covering_masks(radius: int, fixed: int = 0) -> list[int]:
    """Build masks that all include the ``fixed`` bits, such that any ``radius`` other bits are excluded by some mask.

    The free bits are labelled round-robin with the non-zero binary vectors of length ``radius + 1``. A vector's mask
    includes the bits whose labels have an odd dot product with it. ``radius`` labels cannot span the space, so some
    vector is orthogonal to all of them. Masks are signed to match Spark's integer types.
    """
    vectors = range(1, 2 ** (radius + 1))
    free_bits = [
        -(1 << bit) if bit == FINGERPRINT_BITS - 1 else 1 << bit
        for bit in range(FINGERPRINT_BITS)
        if not fixed >> bit & 1
    ]
    labels = [vectors[index % len(vectors)] for index in range(len(free_bits))]
    return [
        fixed
        + sum(
            bit
            for bit, label in zip(free_bits, labels)
            if (label & vector).bit_count() % 2
        )
        for vector in vectors
    ]


def find_near_duplicate_edges(
    fingerprints: DataFrame, radius: int, crowded_bucket: int
) -> DataFrame:
    """Return edges between distinct ``fingerprints`` that form the same components as all pairs within ``radius``."""
    bucket_keys = ["mask", "bits"]
    pending_df, masks, completed_dfs = (
        fingerprints.toDF("node").withColumn("mask", lit(0).cast("bigint")),
        {0},
        [],
    )
    while True:
        mask_families = {mask: build_covering_masks(radius, mask) for mask in masks}
        masks = {mask for family in mask_families.values() for mask in family}
        bucketed_df = pending_df.select(
            "node", explode(_lookup_mask_family("mask", mask_families)).alias("mask")
        )
        bucketed_df = bucketed_df.withColumn(
            "bits", col("node").bitwiseAND(col("mask"))
        )
        if all(
            (~mask % 2**FINGERPRINT_BITS).bit_count() <= _FREE_BITS_THRESHOLD
            for mask in masks
        ):
            break
        hot_buckets = LookupTable(
            bucketed_df.groupBy(bucket_keys)
            .count()
            .where(col("count") > crowded_bucket),
            bucket_keys,
        )
        if not hot_buckets.row_count:
            break
        completed_dfs.append(hot_buckets.join(bucketed_df, "left_anti"))
        pending_df = hot_buckets.join(bucketed_df, "left_semi")
    buckets_df = (
        reduce(DataFrame.union, completed_dfs, bucketed_df)
        .groupBy(bucket_keys)
        .agg(collect_set("node").alias("members"))
    )
    candidates_df = buckets_df.where(size("members") > 1).select("members")
    return candidates_df.mapInArrow(partial(_find_bucket_edges, radius), EDGE_SCHEMA)


def _with_component_ids(
    docs: DataFrame,
    row_id: Column,
    text: str,
    shingle_words: int,
    radius: int,
    crowded_bucket: int,
) -> DataFrame:
    """Return each row's ``id``, fingerprint (``node``) and minimum group ID (``first_id``, null for singletons)."""
    if shingle_words < 1 or not 0 <= radius <= MAX_RADIUS:
        raise ValueError(
            f"shingles need a word or more, and the radius must be from 0 to {MAX_RADIUS}"
        )
    fingerprints_df = checkpoint(
        docs.select(
            row_id.alias("id"), _compute_fingerprints(text, shingle_words).alias("node")
        )
    )
    nodes_df = checkpoint(
        fingerprints_df.groupBy("node").agg(
            F.min("id").alias("id"), count("*").alias("copies")
        )
    )
    root_lookup = LookupTable(
        connected_components(
            find_near_duplicate_edges(nodes_df.select("node"), radius, crowded_bucket)
        ),
        ["node"],
    )

    duplicates_df = root_lookup.join(nodes_df, "left").where(
        col("root").isNotNull() | (col("copies") > 1)
    )
    duplicates_df = duplicates_df.withColumn("root", coalesce("root", "node"))
    component_id_lookup = LookupTable(
        duplicates_df.groupBy("root").agg(F.min("id").alias("first_id")), ["root"]
    )
    return LookupTable(
        component_id_lookup.join(duplicates_df).select("node", "first_id"), ["node"]
    ).join(fingerprints_df, "left")


def _compute_fingerprints(text: str, shingle_words: int) -> Column:
    @arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return simhash(bytes_of(text))


def _lookup_mask_family(mask_col: str, families: dict[int, list[int]]) -> Column:
    entries = (
        f"{mask}L, array({', '.join(f'{child_mask}L' for child_mask in family)})"
        for mask, family in families.items()
    )
    return expr(f"map({', '.join(entries)})")[col(mask_col)]


def _find_bucket_edges(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare all pairs within each bucket, in chunks of bounded size, and yield node-to-root edges."""
    for batch in batches:
        members = batch["members"].flatten().to_numpy()
        bucket_sizes = batch["members"].value_lengths().to_numpy()
        indices = np.arange(len(members))
        pair_counts = np.repeat(np.cumsum(bucket_sizes), bucket_sizes) - indices - 1
        for chunk in slice_by_size(pair_counts, _COMPARISONS_PER_BATCH):
            left = np.repeat(members[chunk], pair_counts[chunk])
            right = members[ranges(indices[chunk] + 1, pair_counts[chunk])]
            within_radius = np.bitwise_count((left ^ right).view(np.uint64)) <= radius
            nodes, roots = find_component_roots(
                left[within_radius], right[within_radius]
            )
            yield pa.record_batch(
                [nodes[nodes != roots], roots[nodes != roots]], ["node", "root"]
            )
