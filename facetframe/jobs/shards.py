"""Key-based routing, updates and compaction for collections partitioned into one directory per shard."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_set,
    count_if,
    create_map,
    element_at,
    get,
    lit,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from facetframe.collection import Collection
from facetframe.errors import InvalidRequest, UpdateFailed
from facetframe.functions.values import long_array
from facetframe.jobs.writing import placed
from facetframe.operators import changelog
from facetframe.operators.joins import LookupTable
from facetframe.operators.updates import combine_delete_queries, require_key
from facetframe.plans.predicates import Query, field
from facetframe.scratch import checkpoint
from facetframe.sources.store import (
    BUCKET_COUNT,
    FILE,
    ROUTED_TO,
    DataFile,
    Snapshot,
    StoredTable,
    route,
)

OK = "ok"
UNCHANGED = "unchanged"
FAILED = "failed"


@dataclass(frozen=True)
class ShardStatus:
    """Update result for one shard. The status is ``failed`` if its document count differs from the expected count."""

    shard: str
    status: str
    removed: int
    added: int
    doc_count: int


@dataclass(frozen=True)
class UpdateReport:
    """Per-shard results of an update."""

    shards: tuple[ShardStatus, ...]

    @property
    def status(self) -> str:
        return FAILED if any(shard.status == FAILED for shard in self.shards) else OK


class ShardUpdateError(UpdateFailed):
    """Raised when at least one shard was not written correctly. No shard is committed."""

    def __init__(self, report: UpdateReport):
        super().__init__(
            f"the update failed on {[shard.shard for shard in report.shards if shard.status == FAILED]}"
        )
        self.report = report


def write_routed(
    store: StoredTable,
    collection: Collection,
    shard_count: int,
    bucket_count: int | None = None,
) -> Snapshot:
    """Write ``collection`` to shards ``shard1`` to ``shardN``, routed by key. Later writes use the same routing.

    With ``bucket_count``, this and all later writes also use Spark bucketing, so joins and aggregations on the key
    avoid shuffling stored documents. They then run one task per bucket, so aim for about 1 GB per bucket.
    """
    if shard_count < 1 or (bucket_count is not None and bucket_count < 1):
        raise InvalidRequest("a collection needs at least one shard and one bucket")
    shards = [f"shard{i}" for i in range(1, shard_count + 1)]
    key_col = collection.field(collection.key).column
    routed_df = require_key(collection.docs, collection.key).withColumn(
        collection.shard_field, route(key_col, shards)
    )
    empty_snapshot = replace(
        store.blank(collection, by_shard=True), notes={BUCKET_COUNT: bucket_count}
    )
    return store.commit(
        store.stage(empty_snapshot.gathered(routed_df), empty_snapshot),
        **{ROUTED_TO: shards},
    )


def find_by_key(store: StoredTable, key: Any) -> DataFrame:
    """Return the documents with ``key``. For collections from :func:`write_routed`, only that key's shard is read."""
    snapshot = store.snapshot()
    collection = store.open(snapshot)
    docs = collection.where(field(collection.key).matches(key, literal=True)).docs
    shards = snapshot.notes.get(ROUTED_TO)
    return (
        docs.where(col(collection.shard_field) == route(lit(key), shards))
        if shards
        else docs
    )


def update_shards(
    store: StoredTable, changelog_df: DataFrame, delete_queries: Sequence[Query] = ()
) -> UpdateReport:
    """Apply the latest change per key in ``changelog_df``, then the delete queries, and commit all shards atomically.

    Existing keys stay in their shard, and new keys are routed to an existing shard. Only files containing deleted or
    replaced documents are rewritten. The report is also recorded in the commit metadata.
    """
    keep_query = ~combine_delete_queries(delete_queries)
    snapshot = _require_sharded_snapshot(store)
    snapshot = snapshot.widened(
        changelog.get_added_docs(changelog_df, store.open(snapshot)).schema
    )
    collection = store.open(snapshot)
    latest_df = changelog.get_latest_changes(changelog_df, collection.key)
    changed_keys = LookupTable(
        latest_df.select(collection.key, lit(True).alias("_changed")), [collection.key]
    )
    incoming_df = changelog.get_added_docs(latest_df, collection).drop(
        collection.shard_field
    )
    added_df = checkpoint(placed(store, snapshot, incoming_df).where(keep_query).docs)

    shard_changes = _compute_shard_changes(
        store.open(snapshot, located=True), changed_keys, keep_query, added_df
    )
    files_to_rewrite = sorted(
        DataFile(*file) for *_, files in shard_changes for file in files
    )
    retained_df = changed_keys.screened_join(
        store.open(snapshot, files_to_rewrite).where(keep_query).docs, "left_anti"
    )
    staged = store.stage(
        retained_df.unionByName(snapshot.gathered(added_df)),
        store.retire(snapshot, files_to_rewrite),
    )

    doc_counts = count_docs_per_shard(store, staged)
    statuses = []
    for shard, retained, removed, added, _ in shard_changes:
        status = (
            FAILED
            if doc_counts.get(shard, 0) != retained + added
            else OK if removed or added else UNCHANGED
        )
        statuses.append(
            ShardStatus(shard, status, removed, added, doc_counts.get(shard, 0))
        )
    report = UpdateReport(tuple(statuses))
    if report.status == FAILED:
        raise ShardUpdateError(report)
    store.commit(staged, last_update={"status": report.status, **asdict(report)})
    return report


def compact(
    store: StoredTable,
    max_files: int = 1,
    *,
    file_bytes: int | None = None,
    sort: bool = False,
) -> Snapshot:
    """Compact each shard with more than ``max_files`` files into at most that many, optionally sorted by key.

    Each output file is written by one task. With ``file_bytes``, a shard too large for ``max_files`` files of that
    size gets as many files as it needs. A bucketed shard keeps one file per bucket. The old files are retained for
    existing readers. A shard compacted to a single file is coalesced without a shuffle.
    """
    if max_files < 1 or (file_bytes is not None and file_bytes < 1):
        raise InvalidRequest(
            "a shard needs at least one file, and a file at least one byte"
        )
    snapshot = _require_sharded_snapshot(store)
    target_file_counts = {}
    for shard, file_count in store.file_counts(snapshot).items():
        min_files = (
            math.ceil(store.size(snapshot.only_shards([shard])) / file_bytes)
            if file_bytes
            else 1
        )
        if file_count > max(
            max_files, min_files, snapshot.notes.get(BUCKET_COUNT) or 0
        ):
            target_file_counts[shard] = max(max_files, min_files)
    if not target_file_counts:
        return snapshot

    def coalesce_shard(df: DataFrame) -> DataFrame:
        return (
            df.coalesce(1).sortWithinPartitions(snapshot.roles["key"])
            if sort
            else df.coalesce(1)
        )

    to_repartition = {
        shard: count
        for shard, count in target_file_counts.items()
        if count > 1 or snapshot.buckets
    }
    to_coalesce = sorted(
        target_file_counts.keys() - to_repartition,
        key=lambda shard: (-store.size(snapshot.only_shards([shard])), shard),
    )
    staged = store.stage_rewritten(snapshot, to_coalesce, coalesce_shard)
    return store.commit(
        _stage_repartitioned_shards(store, staged, to_repartition, sort)
        if to_repartition
        else staged
    )


def count_docs_per_shard(store: StoredTable, snapshot: Snapshot) -> dict[str, int]:
    """Return the document count per shard, which Parquet provides without reading any column data."""
    return dict(store.read(snapshot).groupBy(snapshot.shard_field).count().collect())


def describe_shards(store: StoredTable, *extra_aggs: Column) -> DataFrame:
    """Return ``file_count``, ``doc_count``, ``first_id``, ``last_id`` and any extra aggregates for each shard."""
    snapshot = _require_sharded_snapshot(store)
    collection = store.open(snapshot)
    file_counts = store.file_counts(snapshot)
    file_count_map = create_map(
        *(lit(x) for entry in file_counts.items() for x in entry)
    ).cast("map<string,bigint>")
    return collection.docs.groupBy(collection.shard_field).agg(
        element_at(file_count_map, col(collection.shard_field)).alias("file_count"),
        F.count("*").alias("doc_count"),
        F.min(collection.key).alias("first_id"),
        F.max(collection.key).alias("last_id"),
        *extra_aggs,
    )


def _stage_repartitioned_shards(
    store: StoredTable, snapshot: Snapshot, file_counts: Mapping[str, int], sort: bool
) -> Snapshot:
    """Stage ``snapshot`` with each shard in ``file_counts`` evenly repartitioned into its target number of files."""
    shards_snapshot = snapshot.only_shards(file_counts)
    collection = store.open(shards_snapshot)
    shard_col = col(collection.shard_field)
    shard_index = (array_position(lit(list(file_counts)), shard_col) - 1).cast("int")
    *file_offsets, num_partitions = accumulate(file_counts.values(), initial=0)
    # Salt the hash with the input partition ID so duplicate keys do not skew a single file.
    file_index = pmod(
        xxhash64(collection.key, spark_partition_id()),
        get(long_array(file_counts.values()), shard_index),
    )
    assigned_df = collection.docs.withColumn(
        "_file", (get(long_array(file_offsets), shard_index) + file_index).cast("int")
    )
    repartitioned_df = assigned_df.repartitionById(num_partitions, "_file").drop(
        "_file"
    )
    output_df = (
        repartitioned_df.sortWithinPartitions(shard_col, collection.key)
        if sort
        else repartitioned_df
    )
    return store.stage(output_df, snapshot.without(shards_snapshot))


def _compute_shard_changes(
    collection: Collection,
    changed_keys: LookupTable,
    keep_query: Query,
    added_df: DataFrame,
) -> list[Row]:
    """Return each shard's expected counts of retained, removed and added documents, and the files to rewrite."""
    shard_field = collection.shard_field
    is_retained = col("_changed").isNull() & keep_query.flag(collection)
    existing_df = changed_keys.screened_join(collection.docs, "left")
    existing_df = existing_df.select(
        shard_field, when(is_retained, "kept").otherwise("removed"), FILE
    )
    changes_df = existing_df.union(
        added_df.select(shard_field, lit("added"), lit(None))
    ).toDF(shard_field, "_effect", FILE)
    count_aggs = [
        count_if(col("_effect") == change_type)
        for change_type in ("kept", "removed", "added")
    ]
    files_to_rewrite = collect_set(when(col("_effect") == "removed", col(FILE)))
    return sorted(
        changes_df.groupBy(shard_field).agg(*count_aggs, files_to_rewrite).collect()
    )


def _require_sharded_snapshot(store: StoredTable) -> Snapshot:
    snapshot = store.snapshot()
    if snapshot.shard_field is None:
        raise InvalidRequest(
            f"{store.path} holds no collection that is stored by shard"
        )
    return snapshot
