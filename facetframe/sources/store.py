"""Parquet tables with atomic commits.

Plain Parquet cannot be modified safely while it is being read, so every write goes to a new directory, and a small
commit file then lists the directories that make up the table::

    <path>/data/_write=<id>/[shard=<name>/]part-*.parquet
    <path>/_commits/<number>.json

Readers use the latest commit. A job that fails before committing leaves the table unchanged and can safely be
retried. Files are never deleted or overwritten: a commit that replaces individual files in a directory marks them
as retired (tombstoned), and readers skip them. A table supports one writer at a time.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_left
from collections.abc import Callable, Container, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, fields, replace
from typing import Any, NamedTuple
from urllib.parse import unquote
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    get,
    lit,
    pmod,
    raise_error,
    struct,
    substring_index,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from facetframe.collection import Collection, quoted
from facetframe.errors import CollectionNotFound, UpdateFailed
from facetframe.functions.values import is_in_list
from facetframe.sources.buckets import BucketSpec
from facetframe.sources.folders import HadoopDirectory
from facetframe.sources.schemas import conform_to_schema, merge_schemas

ROUTED_TO = "routed_to"
"""Commit metadata key for the list of shards, set when documents are routed to shards by key."""
BUCKET_COUNT = "bucket_count"
"""Commit metadata key for the number of Spark buckets, set when a routed collection is bucketed by key."""
FILE, ROW = "_file", "_row"
"""Row location columns: the source file's ``name`` and ``size``, and the zero-based row index within that file."""

# The directory name that Spark uses for an empty partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_WRITE_DIR_PREFIX = "data/_write="
# Shard directories must contain only data files, because file counts and sizes are computed from their contents.
_NO_SUCCESS_FILE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
_MAX_CONCURRENT_JOBS = 128


class DataFile(NamedTuple):
    """A Parquet file. ``name`` is its URI, or just the suffix for table-managed files so the table can be moved."""

    name: str
    size: int


@dataclass(frozen=True)
class Snapshot:
    """One version of a table. Snapshot 0 is the empty table before the first commit.

    Attributes:
        number: The commit that published this snapshot, or the parent commit of a staged snapshot.
        schema: The table schema. Columns missing from a file are read as null.
        folders: The data directories: relative to the table, or absolute for external files.
        shard_field: The partition column, if any.
        roles: The keyword arguments used to build a :class:`Collection` from the rows.
        notes: Arbitrary metadata that jobs commit with the data. Later commits inherit it.
        retired: The files in those directories that have been logically removed from the table.
    """

    number: int = 0
    schema: StructType = field(default_factory=StructType)
    folders: tuple[str, ...] = ()
    shard_field: str | None = None
    roles: Mapping[str, Any] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)
    retired: tuple[DataFile, ...] = ()

    @classmethod
    def from_record(cls, record: Mapping[str, Any]) -> Snapshot:
        retired = tuple(map(DataFile._make, record.get("retired", ())))
        parsed = {
            "schema": StructType.fromJson(record["schema"]),
            "folders": tuple(record["folders"]),
        }
        return cls(**{**record, **parsed, "retired": retired})

    def as_record(self) -> dict[str, Any]:
        """Return this snapshot as a JSON-serializable dict."""
        return vars(self) | {"schema": self.schema.jsonValue()}

    def shards(self) -> list[str]:
        """Return the sorted names of the shards that contain data."""
        return (
            sorted(set(map(_parse_shard_name, self.folders)))
            if self.shard_field
            else []
        )

    def only_shards(self, names: Container[str]) -> Snapshot:
        return self.only_folders(
            {folder for folder in self.folders if _parse_shard_name(folder) in names}
        )

    def only_folders(self, selected: Container[str]) -> Snapshot:
        retired = (
            file
            for folder, files in self.by_folder(self.retired).items()
            if folder in selected
            for file in files
        )
        return replace(
            self,
            folders=tuple(filter(selected.__contains__, self.folders)),
            retired=tuple(retired),
        )

    def by_folder(self, files: Iterable[DataFile]) -> dict[str, list[DataFile]]:
        """Group ``files``, retired or not, by directory, skipping those outside this snapshot's directories."""
        folders, files_by_folder = set(self.folders), {}
        external_dir = next(
            (
                folder
                for folder in self.folders
                if not folder.startswith(_WRITE_DIR_PREFIX)
            ),
            None,
        )
        for file in files:
            folder = (
                external_dir
                if _is_external_file(file)
                else _WRITE_DIR_PREFIX + unquote(file.name).rpartition("/")[0]
            )
            if folder in folders:
                files_by_folder.setdefault(folder, []).append(file)
        return files_by_folder

    def holding(self, files: Iterable[DataFile]) -> list[DataFile]:
        """Return the subset of ``files`` that are active in this snapshot."""
        return sorted(
            {
                file for group in self.by_folder(files).values() for file in group
            }.difference(self.retired)
        )

    def without(self, other: Snapshot) -> Snapshot:
        """Return a copy restricted to the directories that are not in ``other``."""
        return self.only_folders(set(self.folders).difference(other.folders))

    def widened(self, schema: StructType) -> Snapshot:
        """Return a copy with ``schema`` merged in recursively. New fields are null in existing rows."""
        return replace(self, schema=merge_schemas(self.schema, schema))

    def last_writes(self, count: int) -> Snapshot:
        """Return a copy restricted to the directories added by the last ``count`` writes."""
        writes = [folder.split("/")[1] for folder in self.folders]
        recent_writes = set(list(dict.fromkeys(writes))[-count:])
        return self.only_folders(
            {
                folder
                for folder, write in zip(self.folders, writes)
                if write in recent_writes
            }
        )

    def gathered(self, rows: DataFrame) -> DataFrame:
        """Rebalance ``rows`` by shard if the table is sharded and unbucketed, so file count scales with data size."""
        return (
            rows.hint("rebalance", self.shard_field)
            if self.shard_field and not self.buckets
            else rows
        )

    @property
    def buckets(self) -> BucketSpec | None:
        num_buckets = self.notes.get(BUCKET_COUNT)
        return (
            BucketSpec(self.roles["key"], num_buckets, self.shard_field)
            if num_buckets
            else None
        )

    def with_roles(self, **roles: Any) -> Snapshot:
        return replace(self, roles={**self.roles, **roles})

    def emptied(self) -> Snapshot:
        """Return a copy with no data and an empty schema, as the base for an overwrite."""
        return replace(self, schema=StructType(), folders=(), retired=())


class StoredTable:
    """A versioned Parquet table at ``path``, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = HadoopDirectory(spark, path)
        self.path = self._folder.path

    def beside(self, name: str) -> StoredTable:
        """Return an auxiliary table under this table's path, such as its quarantine table."""
        return StoredTable(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._has_commit(1)

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Load the snapshot at commit ``version``, defaulting to the latest."""
        version = self._latest_number() if version is None else version
        if version == 0:
            return Snapshot()
        return Snapshot.from_record(
            json.loads(self._folder.read_text(_commit_file_path(version)))
        )

    def resumed(self, version: int | None) -> Snapshot:
        """Return the snapshot at commit ``version``, or an empty one, as the base for the next commit.

        An auxiliary table resumes from the version recorded by its parent table, which discards anything that an
        interrupted run committed after that version.
        """
        return replace(self.snapshot(version or 0), number=self._latest_number())

    def read(
        self,
        snapshot: Snapshot | None = None,
        files: Sequence[DataFile] | None = None,
        *,
        located: bool = False,
    ) -> DataFrame:
        """Read a committed or staged ``snapshot`` (the latest commit by default), optionally limited to ``files``.

        If ``located`` is true, include the row location columns ``FILE`` and ``ROW``.
        """
        snapshot = snapshot or self.snapshot()
        if not snapshot.schema:
            raise CollectionNotFound(f"nothing has been committed at {self.path}")
        dtypes = {column.name: column.dataType for column in snapshot.schema}
        dtypes |= (
            {FILE: "struct<name: string, size: bigint>", ROW: "bigint"}
            if located
            else {}
        )
        if not (snapshot.folders if files is None else files):
            return self.spark.range(0).select(
                *(lit(None).cast(dtype).alias(name) for name, dtype in dtypes.items())
            )
        rows = self._scan(snapshot, files)
        if located or snapshot.retired:
            rows = _add_row_locations(rows, snapshot)
        if snapshot.shard_field:
            rows = rows.withColumn(
                snapshot.shard_field, coalesce(snapshot.shard_field, lit(""))
            )
        return (
            rows.select(*map(quoted, dtypes))
            if snapshot.shard_field or snapshot.retired
            else rows
        )

    def open(
        self,
        snapshot: Snapshot | None = None,
        files: Sequence[DataFile] | None = None,
        *,
        located: bool = False,
    ) -> Collection:
        """Return the result of :meth:`read` as a collection with the table's stored field roles."""
        snapshot = snapshot or self.snapshot()
        return Collection(self.read(snapshot, files, located=located), **snapshot.roles)

    def as_stream(self, **options: Any) -> DataFrame:
        """Read the rows appended to an unsharded table so far as a file stream with the given options."""
        snapshot = self.snapshot()
        folders = ",".join(folder.removeprefix("data/") for folder in snapshot.folders)
        reader = self.spark.readStream.schema(snapshot.schema).options(
            recursiveFileLookup=True, **options
        )
        return reader.parquet(f"{self.path}/data/{{{folders}}}")

    def retire(self, snapshot: Snapshot, files: Sequence[DataFile]) -> Snapshot:
        """Return ``snapshot`` with ``files`` marked as retired, dropping directories left with no active files."""
        updated = replace(snapshot, retired=(*snapshot.retired, *files))
        retired_by_folder = updated.by_folder(updated.retired)
        fully_retired_folders = {
            folder
            for folder in updated.by_folder(files)
            if sum(file.size for file in retired_by_folder[folder])
            == self._folder_size(folder)
        }
        return updated.only_folders(set(snapshot.folders) - fully_retired_folders)

    def create(self, collection: Collection, *, by_shard: bool = False) -> Snapshot:
        """Create or replace the table with the documents of ``collection``, optionally partitioned by shard."""
        empty_snapshot = self.blank(collection, by_shard=by_shard)
        return self.commit(
            self.stage(empty_snapshot.gathered(collection.docs), empty_snapshot)
        )

    def create_empty(self, template: Collection, *, by_shard: bool = False) -> Snapshot:
        """Create or replace the table with the schema and field roles of ``template`` and no rows."""
        return self.commit(
            replace(
                self.blank(template, by_shard=by_shard), schema=template.docs.schema
            )
        )

    def adopt(self, collection: Collection, source_path: str) -> Snapshot:
        """Create the table from ``collection``'s Parquet files at ``source_path`` without copying or modifying them."""
        folders = (HadoopDirectory(self.spark, source_path).path,)
        return self.commit(
            replace(
                self.blank(collection), schema=collection.docs.schema, folders=folders
            )
        )

    def replace(self, rows: DataFrame, **notes: Any) -> Snapshot:
        """Overwrite the table's contents with ``rows`` in a single commit."""
        return self.commit(self.stage(rows, self.snapshot().emptied()), **notes)

    def append(self, rows: DataFrame, **notes: Any) -> Snapshot:
        """Append ``rows`` in a single commit without rewriting existing files."""
        return self.commit(self.stage(rows, self.snapshot()), **notes)

    def note(self, **notes: Any) -> Snapshot:
        """Record ``notes`` in a metadata-only commit."""
        return self.commit(self.snapshot(), **notes)

    def blank(self, collection: Collection, *, by_shard: bool = False) -> Snapshot:
        """Return a base snapshot for staging ``collection``, with its field roles but no data or commit metadata."""
        roles = {
            role.name: getattr(collection, role.name)
            for role in fields(collection)
            if role.name != "docs"
        }
        return Snapshot(
            self._latest_number(),
            roles=roles,
            shard_field=collection.shard_field if by_shard else None,
        )

    def stage(self, rows: DataFrame, base: Snapshot) -> Snapshot:
        """Write ``rows`` and return a snapshot that appends them to ``base``. They are not visible until committed.

        Existing fields are cast to their stored types, unless that would change a value, and new fields are merged
        into the schema. In a routed collection, each row is assigned to a shard by its key.
        """
        shard_field = base.shard_field
        write_dir = f"{_WRITE_DIR_PREFIX}w{uuid4().hex}"
        if base.schema and base.schema.simpleString() != rows.schema.simpleString():
            rows = conform_to_schema(rows, base.widened(rows.schema).schema)
        if shard_field and ROUTED_TO in base.notes:
            rows = rows.withColumn(
                shard_field, route(quoted(base.roles["key"]), base.notes[ROUTED_TO])
            )
        elif shard_field:
            shard_name = coalesce(
                quoted(shard_field).cast("string"),
                raise_error(f"a document has no {shard_field}"),
            )
            rows = rows.withColumn(shard_field, shard_name)
        if base.buckets:
            base.buckets.write(rows, f"{self.path}/{write_dir}")
        else:
            rows.write.parquet(f"{self.path}/{write_dir}", partitionBy=shard_field)
        new_folders = (
            [f"{write_dir}/{name}" for name in self._folder.subfolders(write_dir)]
            if shard_field
            else [write_dir]
        )
        return replace(base.widened(rows.schema), folders=(*base.folders, *new_folders))

    def stage_rewritten(
        self,
        snapshot: Snapshot,
        shards: Sequence[str],
        transform: Callable[[DataFrame], DataFrame],
    ) -> Snapshot:
        """Stage a rewrite of an unbucketed ``snapshot``, applying ``transform`` to each of ``shards`` independently.

        Each shard runs as a separate job that writes directly to its new directory, which avoids shuffling or sorting
        by shard. The jobs run concurrently and are submitted in the given order.
        """
        write_dir = f"{_WRITE_DIR_PREFIX}w{uuid4().hex}"

        def rewrite_shard(name: str) -> str:
            shard_snapshot = snapshot.only_shards([name])
            folder = f"{write_dir}/{shard_snapshot.folders[0].rpartition('/')[2]}"
            rows = transform(self.read(shard_snapshot)).drop(snapshot.shard_field)
            rows.write.options(**_NO_SUCCESS_FILE_OPTIONS).parquet(
                self._path_of(folder)
            )
            return folder

        with ThreadPoolExecutor(
            min(self.spark.sparkContext.defaultParallelism, _MAX_CONCURRENT_JOBS)
        ) as pool:
            # Each job needs its own copy of the caller's job group and tags.
            jobs = [
                inheritable_thread_target(self.spark)(rewrite_shard) for _ in shards
            ]
            new_folders = list(pool.map(lambda job, name: job(name), jobs, shards))
        unchanged = snapshot.without(snapshot.only_shards(set(shards)))
        return replace(unchanged, folders=(*unchanged.folders, *new_folders))

    def commit(self, staged: Snapshot, **notes: Any) -> Snapshot:
        """Commit ``staged``. Raise :class:`UpdateFailed` if the table has changed since its parent commit."""
        committed = replace(
            staged, number=staged.number + 1, notes={**staged.notes, **notes}
        )
        try:
            self._folder.publish_text(
                _commit_file_path(committed.number), json.dumps(committed.as_record())
            )
        except FileExistsError:
            raise UpdateFailed(
                f"another job has changed {self.path} in the meantime"
            ) from None
        return committed

    def file_counts(self, snapshot: Snapshot) -> dict[str, int]:
        """Return the number of active data files in each shard."""
        partitions = {
            shard: snapshot.only_shards([shard]) for shard in snapshot.shards()
        }
        return {
            name: sum(map(self._folder.count_files, part.folders)) - len(part.retired)
            for name, part in partitions.items()
        }

    def size(self, snapshot: Snapshot) -> int:
        """Return the total size in bytes of the snapshot's active files."""
        return sum(map(self._folder_size, snapshot.folders)) - sum(
            file.size for file in snapshot.retired
        )

    def _scan(self, snapshot: Snapshot, files: Sequence[DataFile] | None) -> DataFrame:
        if snapshot.buckets and files is None:
            return snapshot.buckets.read(
                self.spark, snapshot.schema, self.path, snapshot.folders
            )
        reader = self.spark.read.schema(snapshot.schema)
        if snapshot.shard_field:
            reader = reader.option("basePath", f"{self.path}/data")
        return reader.parquet(
            *(
                map(self._path_of, snapshot.folders)
                if files is None
                else map(self._pattern, files)
            )
        )

    def _path_of(self, folder: str) -> str:
        return (
            f"{self.path}/{folder}" if folder.startswith(_WRITE_DIR_PREFIX) else folder
        )

    def _pattern(self, file: DataFile) -> str:
        """Return the file's path with glob characters escaped, because Spark treats paths as glob patterns."""
        escaped = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(file.name))
        return (
            escaped
            if _is_external_file(file)
            else self._path_of(_WRITE_DIR_PREFIX + escaped)
        )

    def _folder_size(self, folder: str) -> int:
        return HadoopDirectory(self.spark, self._path_of(folder)).size()

    def _has_commit(self, version: int) -> bool:
        return self._folder.has(_commit_file_path(version))

    def _latest_number(self) -> int:
        """Find the latest commit number by exponential search, which relies on commit numbers being contiguous."""
        upper_bound = 1
        while self._has_commit(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound),
                True,
                lo=upper_bound // 2 + 1,
                key=lambda n: not self._has_commit(n),
            )
            - 1
        )


def collect_data_files(located: DataFrame) -> list[DataFile]:
    """Collect the distinct files in the ``FILE`` column. This fetches one row per file, like Spark's file listing."""
    return sorted(map(DataFile._make, located.select(f"{FILE}.*").distinct().collect()))


def route(key: Column, shards: Sequence[str]) -> Column:
    """Hash a key to a shard. The result depends only on the key's string value and the set of shards."""
    names = sorted(set(shards))
    return get(
        lit(names), pmod(xxhash64(key.cast("string")), lit(len(names))).cast("int")
    )


def _commit_file_path(version: int) -> str:
    return f"_commits/{version:012d}.json"


def _is_external_file(file: DataFile) -> bool:
    return ":/" in file.name


def _add_row_locations(rows: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Add the ``FILE`` and ``ROW`` columns and filter out retired files, which Spark prunes from the scan."""
    metadata = rows.metadataColumn("_metadata")
    write_ids = {
        folder.removeprefix(_WRITE_DIR_PREFIX).split("/")[0]
        for folder in snapshot.folders
        if folder.startswith(_WRITE_DIR_PREFIX)
    }
    suffix = substring_index(metadata.file_path, _WRITE_DIR_PREFIX, -1)
    name = when(
        is_in_list(substring_index(suffix, "/", 1), sorted(write_ids)), suffix
    ).otherwise(metadata.file_path)
    if snapshot.retired:
        # Spark re-evaluates this predicate for every row, where the size check almost always short-circuits it.
        retired_names, retired_sizes = map(list, zip(*snapshot.retired))
        rows = rows.where(
            ~(
                is_in_list(metadata.file_size, retired_sizes)
                & is_in_list(name, retired_names)
            )
        )
    return rows.withColumns(
        {
            FILE: struct(name.alias("name"), metadata.file_size.alias("size")),
            ROW: metadata.row_index,
        }
    )


def _parse_shard_name(folder: str) -> str:
    name = unquote(folder.rpartition("=")[2])
    return "" if name == _HIVE_DEFAULT_PARTITION else name
