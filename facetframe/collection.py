"""A collection: a DataFrame of documents plus metadata describing the role of each column."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import TYPE_CHECKING

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, create_map, lit, map_filter, to_json
from pyspark.sql.types import ArrayType, MapType, StructType

from facetframe.errors import UnknownField
from facetframe.fields import Field
from facetframe.functions.values import as_text

if TYPE_CHECKING:
    from facetframe.plans.predicates import Query

NO_VERSION = -1

# A table in this size range benefits from parallelism, but may be a single Parquet row group read by a single task.
_REPARTITION_BYTES_RANGE = range(2 << 20, 128 << 20)


@dataclass(frozen=True, eq=False)
class Collection:
    """A table with one document per row. Missing fields are null, and nested fields use dot notation.

    Attributes:
        docs: The DataFrame of documents.
        key: The field that identifies a document. Also the tiebreaker in every sort.
        text_fields: String fields that are tokenized for matching instead of matched exactly.
        default_fields: Fields to search when a predicate does not specify one.
        query_fields: Fields that query strings may reference. Empty allows all fields.
        version_field: The field holding the version number of a document's last write.
        shard_field: The field holding a document's shard name.
        unique_key: False once documents have been added without overwrite. The version is then a second tiebreaker.
    """

    docs: DataFrame
    key: str = "id"
    text_fields: Sequence[str] = ()
    default_fields: Sequence[str] = ()
    query_fields: Sequence[str] = ()
    version_field: str = "doc_version"
    shard_field: str = "shard"
    unique_key: bool = True

    def with_docs(self, docs: DataFrame) -> Collection:
        """Return a copy of this collection backed by ``docs``."""
        return replace(self, docs=docs)

    def where(self, *queries: Query) -> Collection:
        """Filter to the documents that match all ``queries``. An empty query is a no-op."""
        docs = self.docs
        for query in queries:
            docs = docs.where(query.condition(self))
        return self.with_docs(docs)

    def in_shards(self, shards: Iterable[str]) -> Collection:
        """Filter to the given shards, or keep all if none are given. Other shards' partitions are pruned."""
        names = list(dict.fromkeys(shards))
        return (
            self.with_docs(
                self.docs.where(self.field(self.shard_field).equals_any(names))
            )
            if names
            else self
        )

    def spread(self) -> Collection:
        """Repartition across all cores for expensive per-document work, if the table is too small to be split."""
        if self.estimated_bytes() not in _REPARTITION_BYTES_RANGE:
            return self
        return self.with_docs(
            self.docs.repartition(
                self.docs.sparkSession.sparkContext.defaultParallelism
            )
        )

    def estimated_bytes(self) -> int:
        """Return the optimizer's size estimate without running a job. Use it only to choose between plans."""
        return int(
            self.docs._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        )

    def keeping(self, names: Iterable[str]) -> Collection:
        """Select only the top-level columns that contain the given fields or the identity fields."""
        root_cols = dict.fromkeys(
            self._path(self.field(name).name)[0] for name in (*self.identity, *names)
        )
        return self.with_docs(self.docs.select(*map(quoted, root_cols)))

    @property
    def identity(self) -> tuple[str, ...]:
        """The sort tiebreaker fields. They uniquely identify a document only if the key is unique."""
        return (self.key,) if self.unique_key else (self.key, self.version_field)

    def field(self, name: str) -> Field:
        """Look up a field by its exact name, or raise :class:`UnknownField`."""
        if name not in self._fields:
            self._fields[name] = self._resolve(name)
        return self._fields[name]

    def columns(self, names: Iterable[str]) -> list[Column]:
        """Return one column per distinct field name, aliased to that full name."""
        return [self.field(name).column.alias(name) for name in dict.fromkeys(names)]

    def version(self) -> Column:
        """Return each document's version, or -1 if it has none."""
        version_col = (
            quoted(self.version_field)
            if self.version_field in self.docs.columns
            else lit(None)
        )
        return coalesce(version_col.cast("bigint"), lit(NO_VERSION)).alias(
            self.version_field
        )

    def as_map(self, names: Sequence[str] = ()) -> Column:
        """Convert each document to a map of field name to string, omitting nulls. Complex types become JSON."""
        entries = []
        for field in map(self.field, dict.fromkeys(names or self.docs.columns)):
            is_complex = field.is_list or isinstance(
                field.value_type, (StructType, MapType)
            )
            value = (
                to_json(field.column)
                if is_complex
                else as_text(field.column, field.value_type)
            )
            entries += [lit(field.name), value]
        return map_filter(create_map(*entries), lambda _, value: value.isNotNull())

    @cached_property
    def _fields(self) -> dict[str, Field]:
        return {}

    def _path(self, name: str) -> list[str]:
        return [name] if name in self.docs.columns else name.split(".")

    def _resolve(self, name: str) -> Field:
        path = self._path(name)
        value_type, is_list = self.docs.schema, False
        for segment in path:
            if (
                not isinstance(value_type, StructType)
                or segment not in value_type.names
            ):
                raise UnknownField(f"unknown field {name!r}")
            value_type = value_type[segment].dataType
            if isinstance(value_type, ArrayType) and not is_list:
                value_type, is_list = value_type.elementType, True
        return Field(name, quoted(*path), value_type, is_list, name in self.text_fields)


def quoted(*path: str) -> Column:
    """Return the column at ``path``, backtick-quoting each segment to allow special characters."""
    return col(".".join("`" + segment.replace("`", "``") + "`" for segment in path))
