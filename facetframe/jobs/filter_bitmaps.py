"""Persist filter results as bitmaps, so an expensive filter is evaluated once instead of on every search.

A filter's table stores one bitmap, built with Spark's bitmap aggregates, per 32,768-row range of a file that contains
a match. Data files are immutable, so after a commit the filter only needs to be evaluated on new files.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    col,
    conv,
    getbit,
    lit,
    shiftright,
    substring,
)

from facetframe.errors import InvalidRequest, StaleIndex
from facetframe.functions.values import is_in_list
from facetframe.operators.joins import LookupTable
from facetframe.plans.predicates import Query, Sql
from facetframe.sources.store import (
    FILE,
    ROW,
    Snapshot,
    StoredTable,
    collect_data_files,
)


class StoredFilter:
    """Bitmap index of ``query`` over the collection in ``store``. The bitmaps may not have been built yet."""

    def __init__(self, store: StoredTable, query: Query):
        if not self.can_store(query):
            raise InvalidRequest(
                "a filter with a free-form condition, or one nested very deeply, cannot be stored"
            )
        self._store, self._query = store, query
        self._table = store.beside(
            f"filters/{hashlib.sha256(repr(query).encode()).hexdigest()}"
        )

    @staticmethod
    def can_store(query: Query) -> bool:
        """Return False for deeply nested queries and for raw SQL predicates, which may be non-deterministic."""
        return not query.is_deep and not any(
            isinstance(predicate, Sql) for predicate in query.tests()
        )

    def describes(self, snapshot: Snapshot) -> bool:
        return self._table.snapshot().notes.get("of_commit") == snapshot.number

    def update(self) -> None:
        """Incrementally update the bitmaps to the latest commit, evaluating the filter only on unindexed files."""
        latest = self._store.snapshot()
        bitmap_snapshot = self._table.snapshot()
        if self.describes(latest):
            return
        indexed = self._store.snapshot(bitmap_snapshot.notes.get("of_commit", 0))
        is_reusable = indexed.roles == latest.roles and not latest.holding(
            indexed.retired
        )
        unindexed = self._store.open(
            latest.without(indexed) if is_reusable else latest, located=True
        )
        matches_df = _with_bitmap_positions(unindexed.where(self._query).docs)
        bitmaps_df = matches_df.groupBy(FILE, "_bucket").agg(
            bitmap_construct_agg("_bit").alias("_bitmap")
        )
        if is_reusable:
            existing_df = self._table.read(bitmap_snapshot)
            live_file_names = [
                file.name for file in latest.holding(collect_data_files(existing_df))
            ]
            bitmaps_df = bitmaps_df.unionByName(
                existing_df.where(is_in_list(col(FILE)["name"], live_file_names))
            )
        self._table.replace(bitmaps_df, of_commit=latest.number)

    def passing(self, located_df: DataFrame, snapshot: Snapshot) -> DataFrame:
        """Return the rows that match the filter, given rows of ``snapshot`` with file and row index columns.

        Raises ``StaleIndex`` if the bitmaps were not built for that commit.
        """
        bitmap_snapshot = self._table.snapshot()
        if bitmap_snapshot.notes.get("of_commit") != snapshot.number:
            raise StaleIndex(
                f"the bitmaps of {self._query} do not describe commit {snapshot.number}"
            )
        joined_df = LookupTable(
            self._table.read(bitmap_snapshot), [FILE, "_bucket"]
        ).join(_with_bitmap_positions(located_df))
        byte = conv(
            F.hex(substring("_bitmap", shiftright("_bit", 3).cast("int") + 1, lit(1))),
            16,
            10,
        )
        is_set = getbit(byte.cast("int"), (col("_bit") % 8).cast("int")) == 1
        return joined_df.where(is_set).drop("_bucket", "_bit", "_bitmap")


def _with_bitmap_positions(located_df: DataFrame) -> DataFrame:
    """Add each row's bitmap bucket and bit position. Spark's bitmap functions expect 1-based input."""
    row_number = col(ROW) + 1
    return located_df.withColumns(
        {
            "_bucket": bitmap_bucket_number(row_number),
            "_bit": bitmap_bit_position(row_number),
        }
    )
