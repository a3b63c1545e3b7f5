"""Incrementally maintain facet counts as documents are added, replaced and deleted."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    from_json,
    get,
    lit,
    posexplode,
    stack,
    to_json,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from facetframe.collection import Collection
from facetframe.errors import InvalidRequest
from facetframe.functions.shipping import ship_with_tasks
from facetframe.operators import changelog
from facetframe.operators.facets import facet_counts
from facetframe.plans.request import ALL_VALUES
from facetframe.sources.store import StoredTable
from facetframe.streaming.runner import Pace, start
from facetframe.streaming.sink import LAST_BATCH, append_batch

_INITIAL_SEQ = -(2**63)


def start_facet_count_stream(
    log: DataFrame,
    initial: Collection,
    fields: Sequence[str],
    counts: StoredTable,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Maintain the facet counts of ``initial`` in ``counts`` from a change stream. See :func:`read_current_counts`.

    The change with the highest ``seq`` wins for each key, and markers are ignored. The collection is counted once,
    and the first batch loads each document's facet values into Spark's state store. After that, a batch looks up only
    its own keys and appends count deltas. Only changed keys are sent to Python workers.
    """
    if not initial.unique_key:
        raise InvalidRequest(
            "facet counts can only follow a collection that has one document per key"
        )
    ship_with_tasks(_keep_latest_per_key, _update_key_state)
    seed_table = counts.beside("initial_values")
    if not counts.exists():
        seed_table.replace(
            _build_key_versions(initial, fields, lit(_INITIAL_SEQ), lit(True))
        )
        counts.replace(facet_counts(initial, fields, ALL_VALUES))

    def process_batch(transitions: DataFrame, batch_id: int) -> None:
        if counts.snapshot().notes.get(LAST_BATCH) == batch_id:
            # An earlier attempt committed this batch, but Spark updates its state only if the rows are consumed.
            transitions.write.format("noop").mode("append").save()
        else:
            append_batch(
                counts,
                _compute_count_deltas(transitions, fields),
                _sum_counts,
                **{LAST_BATCH: batch_id},
            )

    changes = initial.with_docs(changelog.changes(log, initial.key))
    changes = _build_key_versions(
        changes, fields, col("seq"), col("op") == changelog.ADD
    )
    # The stream-stream join buffers the initial values in state and emits them on each key's first change.
    initial_versions = (
        _mark_key_non_nullable(changes)
        .select("key")
        .dropDuplicates()
        .join(_mark_key_non_nullable(seed_table.as_stream()), "key")
    )
    by_key = (
        changes.mapInPandas(_keep_latest_per_key, changes.schema)
        .union(initial_versions)
        .groupBy("key")
    )
    schemas = "old string, new string", "seq bigint, held string"
    return start(
        by_key.applyInPandasWithState(
            _update_key_state, *schemas, "append", "NoTimeout"
        ),
        process_batch,
        counts.path,
        pace,
    )


def read_current_counts(counts: StoredTable) -> DataFrame:
    """Return ``field_name, facet_value, doc_count`` as of the last committed batch."""
    return _sum_counts(counts.read())


def _build_key_versions(
    collection: Collection, fields: Sequence[str], seq: Column, is_present: Column
) -> DataFrame:
    """Return ``key, seq, held`` rows, where ``held`` is a JSON array with one list of facet values per field."""
    values_json = to_json(
        array(
            *(collection.field(name).facet_values() for name in dict.fromkeys(fields))
        )
    )
    key = collection.field(collection.key).column.cast("string")
    values = when(is_present, values_json).otherwise("[]")
    return (
        collection.docs.select(key, seq.cast("bigint"), values)
        .toDF("key", "seq", "held")
        .dropna()
    )


def _mark_key_non_nullable(versions: DataFrame) -> DataFrame:
    """Make the key non-nullable. With inferred nullability, the state schema would depend on a batch's inputs."""
    return versions.withColumn("key", coalesce("key", lit("")))


def _keep_latest_per_key(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Keep the latest row per key in each pandas batch before the shuffle, to limit skew from hot keys."""
    for pdf in batches:
        yield pdf.sort_values("seq").drop_duplicates("key", keep="last")


def _update_key_state(
    _: tuple, batches: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update a key's state and emit ``old`` and ``new`` values if they differ. Initial values are already counted."""
    versions = [
        version
        for pdf in batches
        for version in zip(pdf["seq"].tolist(), pdf["held"].tolist())
    ]
    previous = state.getOption or next(
        (version for version in versions if version[0] == _INITIAL_SEQ),
        (_INITIAL_SEQ, "[]"),
    )
    latest = max(tuple(previous), *versions)
    state.update(latest)
    if latest[1] != previous[1]:
        yield pd.DataFrame({"old": [previous[1]], "new": [latest[1]]})


def _compute_count_deltas(transitions: DataFrame, fields: Sequence[str]) -> DataFrame:
    deltas = transitions.select(
        stack(lit(2), lit(-1), "old", lit(1), "new").alias("doc_count", "held")
    )
    per_field = deltas.select(
        "doc_count",
        posexplode(from_json("held", "array<array<string>>")).alias("at", "own"),
    )
    field_name = get(lit(list(dict.fromkeys(fields))), "at").alias("field_name")
    return per_field.select(
        field_name, explode("own").alias("facet_value"), "doc_count"
    ).dropna()


def _sum_counts(counts: DataFrame) -> DataFrame:
    totals = counts.groupBy("field_name", "facet_value").agg(
        F.sum("doc_count").alias("doc_count")
    )
    return totals.where(col("doc_count") != 0)
