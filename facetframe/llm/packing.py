"""Pack document pieces into training sequences using best-fit vector bin packing.

A sequence has three capacities: tokens, documents, and attention cost, which is the sum of its pieces' squared lengths.
Pieces are placed longest first. Among the sequences where it fits in every dimension, a piece is assigned to the one
with the smallest weighted residual norm or, under the dot-product rule, the one whose remaining capacity is best
aligned with the piece's demand vector (Panigrahy et al., *Heuristics for vector bin packing*, 2011).

Pieces are hash-partitioned into groups of bounded size, and each group is packed by a single task. Every group has the
same length distribution as the corpus, so partitioning costs about one partially filled sequence per group.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from facetframe.llm.columns import unique_column_name
from facetframe.scratch import checkpoint_with_metrics

RESIDUAL_NORM = "residual_norm"
DOT_PRODUCT = "dot_product"


class Resources(NamedTuple):
    """One value per packing dimension: either a sequence's capacity or the dimension's weight in the fit cost."""

    tokens: float
    documents: float
    attention: float


def pack_pieces(
    pieces: DataFrame,
    capacity: Resources,
    *,
    weights: Resources = Resources(tokens=1, documents=1, attention=1),
    rule: str = RESIDUAL_NORM,
    pieces_per_group: int = 16_384,
) -> DataFrame:
    """Pack rows by ``length``, adding a ``sequence_id`` and an ``offset`` in that sequence. Pieces are contiguous.

    No sequence exceeds ``capacity``, except that an oversized piece gets its own sequence. Each task holds about
    ``pieces_per_group`` rows at a time. Sequence ids are unique but not consecutive.

    A null or negative length counts as 0. Ties in length are broken by row order, and duplicate rows are packed
    individually. Empty input produces empty output. Other columns pass through, but existing ``sequence_id`` and
    ``offset`` columns are overwritten.
    """
    if (
        rule not in (RESIDUAL_NORM, DOT_PRODUCT)
        or min(*capacity, pieces_per_group) < 1
        or min(weights) < 0
    ):
        raise ValueError(
            "packing needs a known rule, capacities and groups of 1 or more, and no negative weights"
        )
    pieces = pieces.drop("sequence_id", "offset")
    row_id_col = unique_column_name(pieces, "row")
    group_col = unique_column_name(pieces, "group")
    length = greatest(col("length").cast("double"), lit(0))
    fills_sequence = (length >= capacity.tokens) | (
        length * length >= capacity.attention
    )

    # Assign row ids after the checkpoint so that a retried task generates the same ids.
    checkpointed, (num_packable,) = checkpoint_with_metrics(
        pieces, count_if(~fills_sequence)
    )
    indexed = checkpointed.withColumn(row_id_col, monotonically_increasing_id())
    num_groups = max(math.ceil(num_packable / pieces_per_group), 1)

    def pack_group(table: pa.Table) -> pa.Table:
        table = table.sort_by(row_id_col)
        lengths = table["length"].fill_null(0).to_numpy().astype(np.int64).clip(min=0)
        sequence_heads, offsets = pack_best_fit(lengths, capacity, weights, rule)
        return table.append_column(
            "sequence_id", table[row_id_col].take(sequence_heads)
        ).append_column("offset", pa.array(offsets))

    packable = indexed.where(~fills_sequence).withColumn(
        group_col, pmod(xxhash64(row_id_col), lit(num_groups)).cast("int")
    )
    schema = StructType(
        [*packable.schema, *StructType.fromDDL("sequence_id bigint, offset bigint")]
    )
    packed = (
        packable.repartitionById(num_groups, group_col)
        .groupBy(group_col)
        .applyInArrow(pack_group, schema)
        .drop(group_col)
    )
    singletons = indexed.where(fills_sequence).withColumns(
        {"sequence_id": col(row_id_col), "offset": lit(0).cast("bigint")}
    )
    return packed.unionByName(singletons).drop(row_id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``, with its pieces' ``ids`` concatenated in offset order and their ``lengths``.

    The lengths give a trainer the attention mask boundaries. Null ids are treated as empty, and other columns are
    ignored.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", coalesce("ids", lit(b"")).alias("ids")))
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    return sequences.select(
        "sequence_id", ids.alias("ids"), col("pieces.length").alias("lengths")
    )


def pack_best_fit(
    lengths: np.ndarray, capacity: Resources, weights: Resources, rule: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per piece, the index of its sequence's first piece and its offset. Ties go to the earlier sequence."""
    limits = np.array(capacity, float)
    # Normalise each dimension by its capacity.
    scale = np.array(weights) / limits**2
    demands = np.stack([lengths, np.ones_like(lengths), lengths**2], axis=1).astype(
        float
    )[:, :, None]
    remaining = np.repeat(limits[:, None], len(lengths), axis=1)
    first_pieces = []
    sequence_heads = np.empty_like(lengths)
    offsets = np.empty_like(lengths)
    for piece in np.argsort(-lengths, kind="stable").tolist():
        demand = demands[piece]
        candidates = (
            (remaining[:, : len(first_pieces)] >= demand).all(axis=0).nonzero()[0]
        )
        if len(candidates):
            sequence = candidates[
                _compute_fit_cost(
                    remaining.take(candidates, axis=1), demand, scale, rule
                ).argmin()
            ]
        else:
            sequence = len(first_pieces)
            first_pieces.append(piece)
        sequence_heads[piece], offsets[piece] = first_pieces[sequence], round(
            limits[0] - remaining[0, sequence]
        )
        remaining[:, sequence] -= demand[:, 0]
    return sequence_heads, offsets


def _compute_fit_cost(
    remaining: np.ndarray, demand: np.ndarray, scale: np.ndarray, rule: str
) -> np.ndarray:
    """Return the cost of placing a piece in each candidate sequence. Lower is better."""
    scale = scale[:, None]
    if rule == RESIDUAL_NORM:
        return (scale * (remaining - demand) ** 2).sum(axis=0)
    # Divide by the norm, or the emptiest sequence would always have the largest dot product.
    return -(scale * remaining * demand).sum(axis=0) / np.sqrt(
        (scale * remaining**2).sum(axis=0)
    ).clip(min=np.finfo(float).tiny)
