"""Build a collection's text index and update it incrementally, without rereading unchanged texts.

Main postings are written only by :func:`build_index` and :func:`merge_recent_postings`, and recent postings only by
:func:`index_changes`. A merge can therefore run concurrently with a stream that is publishing changes.
"""

from __future__ import annotations

import math
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, sha2, struct, to_json, when

from facetframe.collection import Collection
from facetframe.errors import InvalidRequest, StaleIndex
from facetframe.index.postings import (
    TERM_SORT_COLUMNS,
    build_postings,
    build_sorted_postings,
    build_trigrams,
    build_vocabulary,
)
from facetframe.index.reader import (
    GENERATION,
    MERGED_THROUGH,
    OF_COMMIT,
    RECENT,
    TRIGRAMS,
    VOCABULARY,
    TextIndex,
)
from facetframe.operators.joins import LookupTable
from facetframe.operators.terms import ALL_TEXTS_TERM
from facetframe.operators.updates import require_key
from facetframe.sources.store import Snapshot, StoredTable
from facetframe.streaming.sink import append_batch

FILE_POSTINGS = 1_000_000
"""Approximate maximum postings per main file, regardless of text compression. Each file is sorted by one task."""


def get_index_table(store: StoredTable) -> StoredTable:
    """Return the table that holds the text index for the collection in ``store``."""
    return store.beside("text_index")


def build_index(store: StoredTable) -> TextIndex:
    """Index all text fields in the latest commit of ``store``. An interrupted build publishes nothing."""
    snapshot = store.snapshot()
    table = get_index_table(store)
    collection = _require_valid_keys(store.open(snapshot))
    texts = collection.keeping(
        [
            *collection.text_fields,
            *{collection.version_field} & set(collection.docs.columns),
        ]
    )
    metadata = {
        OF_COMMIT: snapshot.number,
        MERGED_THROUGH: table.beside(RECENT).snapshot().number,
    }
    empty_snapshot = replace(table.blank(collection), notes=metadata)
    return _publish(
        table,
        build_sorted_postings(texts, texts.version(), FILE_POSTINGS),
        empty_snapshot,
    )


def open_index(store: StoredTable, snapshot: Snapshot | None = None) -> TextIndex:
    """Open the index for ``snapshot`` (default: latest). Raise ``StaleIndex`` if it does not match that commit."""
    index = TextIndex(get_index_table(store))
    commit_number = (snapshot or store.snapshot()).number
    if index.of_commit != commit_number:
        raise StaleIndex(
            f"the text index of {store.path} describes commit {index.of_commit}, not {commit_number}"
        )
    return index


def update_index(store: StoredTable) -> TextIndex:
    """Update the index to the latest commit of ``store``, building it from scratch if necessary.

    Only files that differ between the indexed and latest commits are read, and only their changed documents are
    reindexed. An index maintained by a stream is rejected, because the stream's changes would be lost.
    """
    table = get_index_table(store)
    latest = store.snapshot()
    index = TextIndex(table) if table.exists() else None
    if index and index.of_commit is None:
        raise InvalidRequest(f"a stream keeps the text index of {store.path}")
    if index is None or index.main.roles != latest.roles:
        return build_index(store)
    if index.of_commit == latest.number:
        return index
    indexed = store.snapshot(index.of_commit)
    removed = _read_file_difference(store, indexed, latest)
    added = _read_file_difference(store, latest, indexed)
    key = added.key
    row_hash = sha2(
        to_json(struct(added.version(), *added.columns(added.text_fields))), 256
    )
    combined_df = removed.docs.unionByName(added.docs, allowMissingColumns=True)
    changed_keys = LookupTable(
        combined_df.groupBy(key, row_hash)
        .count()
        .where(col("count") == 1)
        .select(key)
        .distinct(),
        [key],
    )
    deleted_df = changed_keys.table.join(added.docs, key, "left_anti").withColumn(
        "_is_deleted", lit(True)
    )
    changes_df = changed_keys.screened_join(added.docs, "left_semi").unionByName(
        deleted_df, allowMissingColumns=True
    )
    index_changes(table, added.with_docs(changes_df), col("_is_deleted"), latest.number)
    return TextIndex(table)


def index_changes(
    table: StoredTable,
    changes: Collection,
    is_deleted: Column,
    source_commit: int | None = None,
) -> None:
    """Atomically publish postings for ``changes`` (one document per key), superseding those keys' earlier postings."""
    recent_table = table.beside(RECENT)
    merged_through = table.snapshot().notes[MERGED_THROUGH]
    previous_snapshot = recent_table.snapshot()
    postings = build_postings(
        _require_valid_keys(changes),
        when(is_deleted, None).otherwise(changes.version()),
    )
    postings = postings.where(
        col("version").isNotNull() | (col("term") == ALL_TEXTS_TERM)
    )

    def drop_merged_and_sort(df: DataFrame) -> DataFrame:
        return df.where(col(GENERATION) > merged_through).sortWithinPartitions(
            *TERM_SORT_COLUMNS
        )

    batch_df = postings.withColumn(
        GENERATION, lit(previous_snapshot.number + 1).cast("bigint")
    )
    base_snapshot = (
        previous_snapshot.emptied()
        if previous_snapshot.number == merged_through
        else previous_snapshot
    )
    append_batch(
        recent_table,
        batch_df,
        drop_merged_and_sort,
        onto=base_snapshot,
        **{OF_COMMIT: source_commit},
    )


def merge_recent_postings(table: StoredTable, min_size_ratio: float = 0.0) -> TextIndex:
    """Merge recent postings into the main postings if their relative size exceeds ``min_size_ratio``.

    The source texts are not read.
    """
    index = TextIndex(table)
    main_bytes = table.size(index.main)
    recent_bytes = table.beside(RECENT).size(index.recent) if index.recent else 0
    if recent_bytes <= min_size_ratio * main_bytes:
        return index
    empty_snapshot = replace(
        index.main.emptied(),
        notes={OF_COMMIT: index.of_commit, MERGED_THROUGH: index.recent.number},
    )
    posting_count = (
        table.read(index.main).count() + table.beside(RECENT).read(index.recent).count()
    )
    file_count = max(
        math.ceil(posting_count / FILE_POSTINGS),
        table.spark.sparkContext.defaultParallelism,
    )
    # Include the key so that a frequent term can be split across range partitions.
    partitioned_df = index.postings().repartitionByRange(
        file_count, *TERM_SORT_COLUMNS, "key"
    )
    return _publish(
        table, partitioned_df.sortWithinPartitions(*TERM_SORT_COLUMNS), empty_snapshot
    )


def _publish(
    table: StoredTable, sorted_postings: DataFrame, empty_snapshot: Snapshot
) -> TextIndex:
    """Publish postings, vocabulary and trigrams atomically: the final commit references the other two snapshots."""
    staged = table.stage(sorted_postings, empty_snapshot)
    vocabulary = table.beside(VOCABULARY).replace(
        build_vocabulary(table.read(staged, located=True))
    )
    trigrams = table.beside(TRIGRAMS).replace(
        build_trigrams(table.beside(VOCABULARY).read(vocabulary))
    )
    table.commit(staged, **{VOCABULARY: vocabulary.number, TRIGRAMS: trigrams.number})
    return TextIndex(table)


def _require_valid_keys(collection: Collection) -> Collection:
    if not (collection.unique_key and collection.text_fields):
        raise InvalidRequest(
            "a text index needs a collection with text fields and one document per key"
        )
    return collection.with_docs(require_key(collection.docs, collection.key))


def _read_file_difference(
    store: StoredTable, snapshot: Snapshot, other: Snapshot
) -> Collection:
    """Read the documents from files that are in ``snapshot`` but not in ``other``."""
    folder_diff = store.open(snapshot.without(other))
    return folder_diff.with_docs(
        folder_diff.docs.union(store.read(snapshot, snapshot.holding(other.retired)))
    )
