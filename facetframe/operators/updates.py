"""Keyed inserts, upserts and deletes, expressed as transformations that return a new collection.

Adds are always full documents: they replace the existing document rather than patch it, and new fields extend the
schema. Stored documents are joined only against the changed keys. If those keys can be broadcast, no documents are
shuffled; otherwise only the documents that pass a Bloom filter are.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import attrgetter

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, max_by, raise_error, struct

from facetframe.collection import Collection, quoted
from facetframe.errors import InvalidRequest
from facetframe.operators.joins import LookupTable, any_of_table, none_of_table
from facetframe.operators.ranking import with_group_row_number
from facetframe.plans.predicates import EVERYTHING, Query, any_of, field, is_empty
from facetframe.sources.schemas import conform_to_schema, merge_schemas

DELETE_FLAG_COLUMN = "_leaves"
"""Temporary boolean column that flags the stored documents an update removes."""


@dataclass(frozen=True, eq=False)
class Update:
    """A batch of changes, applied in order: adds, deletes by id, then deletes by query.

    Attributes:
        adds: Documents to add, including the key column. When overwriting, the highest version per key is kept.
        delete_ids: A single-column DataFrame of keys to delete. Null, unknown and duplicate keys are ignored.
        delete_queries: Queries whose matches are deleted. Empty queries are rejected.
        overwrite: Whether adds replace existing documents with the same key (upsert) or are appended.
    """

    adds: DataFrame | None = None
    delete_ids: DataFrame | None = None
    delete_queries: Sequence[Query] = ()
    overwrite: bool = True

    def __post_init__(self) -> None:
        combine_delete_queries(self.delete_queries)


@dataclass(frozen=True, eq=False)
class ChangeSet:
    """The normalized form of any update: the documents to delete and the documents to insert.

    Attributes:
        flagged: Returns the documents of any subset of the collection with ``DELETE_FLAG_COLUMN`` added.
        arriving: The documents to insert.
        admitted: Returns the incoming documents to keep, once they have the collection's full schema and their shard.
        keeps_keys_unique: False if the change may introduce duplicate keys.
        suspects: A query that every deleted document matches, pushed down to skip Parquet row groups.
    """

    flagged: Callable[[Collection], DataFrame]
    arriving: DataFrame | None = None
    admitted: Callable[[Collection], DataFrame] = attrgetter("docs")
    keeps_keys_unique: bool = True
    suspects: Query = EVERYTHING

    def staying(self, subset: Collection) -> DataFrame:
        return (
            self.flagged(subset)
            .where(~col(DELETE_FLAG_COLUMN))
            .drop(DELETE_FLAG_COLUMN)
        )


def prepare_update(collection: Collection, update: Update) -> ChangeSet:
    """Build the change set for ``update``. Replaced and deleted keys share one join against the stored documents."""
    key = collection.key
    adds = update.adds
    keep_filter = ~combine_delete_queries(update.delete_queries)
    key_dfs = [] if update.delete_ids is None else [update.delete_ids]
    if adds is not None and update.overwrite:
        key_dfs.append(adds.select(key))
    key_deletes = prepare_delete(collection, key_dfs)
    return ChangeSet(
        flagged=lambda subset: key_deletes.flagged(subset).withColumn(
            DELETE_FLAG_COLUMN, col(DELETE_FLAG_COLUMN) | ~keep_filter.flag(subset)
        ),
        arriving=(
            None
            if adds is None
            else _get_effective_adds(
                collection.with_docs(require_key(adds, key)), update
            )
        ),
        admitted=lambda incoming: incoming.where(keep_filter).docs,
        keeps_keys_unique=adds is None or update.overwrite,
        suspects=any_of(key_deletes.suspects, *update.delete_queries),
    )


def prepare_upsert(
    collection: Collection, keys: DataFrame, docs: DataFrame
) -> ChangeSet:
    """Build a change set that replaces all documents whose key is in the single-column ``keys`` with ``docs``."""
    return replace(prepare_delete(collection, [keys]), arriving=docs)


def apply_update(collection: Collection, update: Update) -> Collection:
    """Return the collection with ``update`` applied. A document added and deleted in the same batch is removed."""
    change_set = prepare_update(collection, update)
    incoming_df = (
        collection.docs.limit(0) if change_set.arriving is None else change_set.arriving
    )
    # Conform both sides to the merged schema, since a delete query may reference a field that only one side has.
    schema = merge_schemas(collection.docs.schema, incoming_df.schema)
    stored, incoming = (
        collection.with_docs(conform_to_schema(docs, schema))
        for docs in (collection.docs, incoming_df)
    )
    docs = change_set.staying(stored).unionByName(change_set.admitted(incoming))
    return replace(
        collection,
        docs=docs,
        unique_key=collection.unique_key and change_set.keeps_keys_unique,
    )


def prepare_delete(collection: Collection, key_dfs: Sequence[DataFrame]) -> ChangeSet:
    """Build a change set that deletes the documents whose key is in any of the single-column ``key_dfs``."""
    if not key_dfs:
        return ChangeSet(
            lambda subset: subset.docs.withColumn(DELETE_FLAG_COLUMN, lit(False)),
            suspects=~EVERYTHING,
        )
    key = collection.key
    key_type = collection.field(collection.key).value_type
    keys = reduce(
        DataFrame.union,
        (df.toDF(key).select(quoted(key).try_cast(key_type)) for df in key_dfs),
    )
    key_lookup = LookupTable(
        keys.toDF(key).dropna().distinct().withColumn(DELETE_FLAG_COLUMN, lit(True)),
        [key],
    )

    def flag_deletes(subset: Collection) -> DataFrame:
        return key_lookup.screened_join(subset.docs, "left").withColumn(
            DELETE_FLAG_COLUMN, col(DELETE_FLAG_COLUMN).isNotNull()
        )

    if (pushdown_keys := key_lookup.few_keys) is None:
        return ChangeSet(flag_deletes)
    return ChangeSet(
        flag_deletes,
        suspects=(
            field(key).any_of(pushdown_keys, literal=True)
            if pushdown_keys
            else ~EVERYTHING
        ),
    )


def delete_by_id(collection: Collection, keys: DataFrame) -> Collection:
    """Remove the documents whose key is in the single-column DataFrame ``keys``."""
    return none_of_table(collection, collection.key, keys)


def delete_by_query(collection: Collection, *queries: Query) -> Collection:
    """Remove the documents that match any of ``queries``."""
    return collection.where(~combine_delete_queries(queries))


def combine_delete_queries(delete_queries: Sequence[Query]) -> Query:
    """Combine delete queries with OR. Empty queries are rejected so that a missing clause cannot delete everything."""
    if any(map(is_empty, delete_queries)):
        raise InvalidRequest(
            "a delete query is empty; pass EVERYTHING to delete all documents"
        )
    return any_of(*delete_queries)


def latest_per_key(df: DataFrame, key: str, version: str) -> DataFrame:
    """Deduplicate by ``key``, keeping the highest ``version``. Rows are partially aggregated before the shuffle."""
    # Wrap the version in a struct so that nulls sort lowest instead of being ignored by max_by.
    return (
        df.groupBy(key)
        .agg(max_by(struct("*"), struct(version)).alias("_latest"))
        .select("_latest.*")
    )


def with_missing_columns(reference_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Add a null column to ``docs`` for every column that exists only in ``reference_df``."""
    return docs.withColumns(
        {
            c.name: lit(None).cast(c.dataType)
            for c in reference_df.schema
            if c.name not in docs.columns
        }
    )


def require_key(docs: DataFrame, key: str) -> DataFrame:
    """Return ``docs`` with a runtime check that fails the job if a document has a null key."""
    return docs.withColumn(
        key, coalesce(quoted(key), raise_error(f"a document has no {key}"))
    )


def with_copy_numbers(stored: Collection, new_docs: DataFrame) -> DataFrame:
    """Add ``copy_no`` to ``new_docs``: a per-key row number in version order, offset by that key's stored count."""
    key = stored.key
    stored_counts = (
        any_of_table(stored, key, new_docs.select(key))
        .docs.groupBy(key)
        .agg(count("*").alias("_earlier"))
    )
    numbered_df = LookupTable(stored_counts, [key]).join(
        with_group_row_number(new_docs, key, stored.version_field, "copy_no"), "left"
    )
    return numbered_df.withColumn(
        "copy_no", col("copy_no") + coalesce("_earlier", lit(0))
    ).drop("_earlier")


def _get_effective_adds(adds: Collection, update: Update) -> DataFrame:
    """Return the adds that are neither superseded by another add nor deleted by id."""
    docs, version = adds.docs, adds.version_field
    if update.overwrite:
        docs = (
            docs
            if version in docs.columns
            else docs.withColumn(version, lit(None).cast("bigint"))
        )
        docs = latest_per_key(docs, adds.key, version)
    return (
        docs
        if update.delete_ids is None
        else delete_by_id(adds.with_docs(docs), update.delete_ids).docs
    )
