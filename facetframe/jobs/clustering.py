"""Z-order clustering of a collection into blocks, enabling data skipping for range queries on multiple fields.

A block is a Parquet file covering a contiguous :mod:`~facetframe.operators.z_order` range. A small sidecar table
stores min/max statistics for each block, so a search can skip non-matching blocks without opening them.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from facetframe.collection import Collection, quoted
from facetframe.errors import InvalidRequest
from facetframe.functions.values import reduce_balanced, holds
from facetframe.operators.z_order import with_z_values
from facetframe.plans.predicates import AllOf, AnyOf, Between, Match, Query
from facetframe.sources.store import FILE, Snapshot, StoredTable, collect_data_files

BLOCKS_TABLE = "blocks"
DEFAULT_BLOCK_DOCS = 500_000


def cluster(
    store: StoredTable, fields: Sequence[str], block_docs: int = DEFAULT_BLOCK_DOCS
) -> Snapshot:
    """Rewrite the collection into blocks of about ``block_docs`` documents, Z-ordered by ``fields``.

    Document contents and shard assignments are unchanged, and the old files are retained for existing readers. Later
    updates preserve the blocks they do not modify; recluster once many blocks have been replaced.
    """
    snapshot, blocks_table, fields = (
        store.snapshot(),
        store.beside(BLOCKS_TABLE),
        list(dict.fromkeys(fields)),
    )
    if block_docs < 1 or snapshot.buckets:
        raise InvalidRequest(
            "a block holds at least one document, and a collection in buckets cannot have blocks"
        )
    collection = store.open(snapshot)
    doc_count = collection.docs.count()
    sort_cols = [
        *map(quoted, filter(None, [snapshot.shard_field])),
        col("_z"),
        *collection.columns(collection.identity),
    ]
    z_order_df = with_z_values(collection, fields, doc_count, "_z")
    z_order_df = z_order_df.repartitionByRange(
        max(math.ceil(doc_count / block_docs), 1), *sort_cols
    )
    staged = store.stage(
        z_order_df.sortWithinPartitions(*sort_cols).drop("_z"),
        snapshot.only_folders(()),
    )

    min_max_aggs = []
    for i, column in enumerate(collection.field(name).column for name in fields):
        min_max_aggs += [
            F.min(column).alias(f"low{i}"),
            F.max(column).alias(f"high{i}"),
        ]
    stats_df = store.read(staged, located=True).groupBy(FILE).agg(*min_max_aggs)
    return store.commit(
        staged,
        **{
            BLOCKS_TABLE: blocks_table.replace(
                stats_df, fields=fields, covered=staged.folders
            ).number
        },
    )


def open_pruned_collection(
    store: StoredTable,
    query: Query,
    snapshot: Snapshot | None = None,
    *,
    located: bool = False,
) -> Collection:
    """Open the collection, pruning blocks that cannot match ``query``. Files written after clustering are kept."""
    snapshot = snapshot or store.snapshot()
    blocks_table = store.beside(BLOCKS_TABLE)
    if BLOCKS_TABLE not in snapshot.notes:
        return store.open(snapshot, located=located)
    stats_snapshot = blocks_table.snapshot(snapshot.notes[BLOCKS_TABLE])
    clustered = snapshot.only_folders(set(stats_snapshot.notes["covered"]))
    unclustered = store.open(snapshot.without(clustered), located=located)
    stats_df = blocks_table.read(stats_snapshot)
    may_match = holds(_may_match(query, unclustered, stats_snapshot.notes["fields"]))
    if stats_df.where(~may_match).isEmpty():
        return store.open(snapshot, located=located)
    candidate_files = clustered.holding(collect_data_files(stats_df.where(may_match)))
    return unclustered.with_docs(
        store.read(snapshot, candidate_files, located=located).unionByName(
            unclustered.docs
        )
    )


def _may_match(query: Query, collection: Collection, fields: list[str]) -> Column:
    """Build a pruning predicate that is false or null only if a block's min/max statistics rule out any match."""
    if isinstance(query, (AllOf, AnyOf)) and not query.is_deep:
        return query.combined(
            [_may_match(subquery, collection, fields) for subquery in query.parts]
        )
    is_range = isinstance(query, Between)
    if (
        not (is_range or (isinstance(query, Match) and not query.patterns))
        or query.name not in fields
    ):
        return lit(True)
    field = collection.field(query.name)
    field_index = fields.index(query.name)
    block_min = col(f"low{field_index}")
    block_max = col(f"high{field_index}")
    overlaps = [
        (block_max >= (block_max if low is None else field.literal(low)))
        & (block_min <= (block_min if high is None else field.literal(high)))
        for low, high in (
            [(query.low, query.high)] if is_range else zip(query.values, query.values)
        )
    ]
    return lit(True) if field.is_text else reduce_balanced(operator.or_, overlaps)
