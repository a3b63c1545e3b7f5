"""Cross-collection operations: federated search, alias resolution and version comparison."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    forall,
    lit,
    split,
    when,
)

from facetframe.collection import Collection
from facetframe.errors import CollectionNotFound, InvalidRequest
from facetframe.functions.values import holds
from facetframe.operators.joins import LookupTable
from facetframe.plans.predicates import Query


def union(collections: Mapping[str, Collection]) -> Collection:
    """Union the named collections, tagging each document with its ``collection_name``.

    Fields are matched by name and are null where a collection lacks them. Documents are not deduplicated. The
    first collection determines the key, text and default fields.
    """
    tagged_dfs = [
        member.docs.withColumn("collection_name", lit(name))
        for name, member in collections.items()
    ]
    docs = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )
    first = next(iter(collections.values()))
    return replace(
        first, docs=docs, unique_key=first.unique_key and len(collections) == 1
    )


@dataclass(frozen=True, eq=False)
class Catalog:
    """A registry of named collections and aliases for groups of them.

    Attributes:
        collections: The collections, keyed by name.
        aliases: A table of ``alias_name`` and ``members``, a comma-separated list of collection names. An
            alias is invalid if it has no members or any member is not a collection.
        default: The collection or alias to use when a request does not specify one.
    """

    collections: Mapping[str, Collection]
    aliases: DataFrame | None = None
    default: str | None = None

    def resolve(self, name: str | None = None) -> Collection:
        """Resolve a collection name, alias or comma-separated list of collection names to a single collection."""
        name = name or self.default
        if not name:
            raise InvalidRequest(
                "the request names no collection, and there is no default collection"
            )
        members = name
        if name not in self.collections and self.aliases is not None:
            alias = self.aliases.where(col("alias_name") == name).first()
            members = (alias["members"] or "") if alias else name
        unknown = [
            member for member in members.split(",") if member not in self.collections
        ]
        if unknown:
            raise CollectionNotFound(
                f"{name!r} refers to the unknown collection {unknown[0]!r}"
            )
        return union(
            {member: self.collections[member] for member in members.split(",")}
        )

    def search_every_alias(self, query: Query, fields: Sequence[str]) -> DataFrame:
        """Search all aliases in one scan, returning ``alias_name, status, collection_name`` and ``fields`` per alias and hit.

        An invalid alias produces a single row with the status ``not_found``.
        """
        members = array_distinct(split("members", ","))
        is_valid = holds(
            forall(members, lambda member: member.isin(list(self.collections)))
        )
        membership = self.aliases.where(is_valid).select(
            "alias_name", explode(members).alias("collection_name")
        )
        hits = union(self.collections).where(query)
        alias_hits = LookupTable(membership, ["collection_name"]).join(
            hits.docs.select("collection_name", *hits.columns(fields))
        )
        invalid_aliases = self.aliases.where(~is_valid).select(
            "alias_name", lit("not_found").alias("status")
        )
        return invalid_aliases.unionByName(
            alias_hits.withColumn("status", lit("ok")), allowMissingColumns=True
        )


def compare_versions(live: Collection, archive: Collection) -> DataFrame:
    """Return the ``state``, the highest version on each side and ``archive_copies`` for each key in either collection.

    The state is ``only_live``, ``only_archive``, ``live_newer``, ``archive_newer`` or ``same``. Both sides are
    unioned and aggregated instead of joined, so duplicate keys do not cause join fan-out.
    """
    combined = live.docs.select(live.key, live.version().alias("_live")).unionByName(
        archive.docs.select(
            col(archive.key).alias(live.key), archive.version().alias("_archive")
        ),
        allowMissingColumns=True,
    )
    versions = combined.groupBy(live.key).agg(
        F.max("_live").alias("live_version"),
        F.max("_archive").alias("archive_version"),
        count("_archive").alias("archive_copies"),
    )
    live_version = col("live_version")
    archive_version = col("archive_version")
    state = (
        when(archive_version.isNull(), "only_live")
        .when(live_version.isNull(), "only_archive")
        .when(live_version > archive_version, "live_newer")
        .when(live_version < archive_version, "archive_newer")
        .otherwise("same")
    )
    return versions.select(
        live.key, state.alias("state"), live_version, archive_version, "archive_copies"
    )
