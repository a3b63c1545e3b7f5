"""Change logs: tables of ``seq``, ``op``, a key and document fields. Rows with the same ``seq`` are duplicates.

``add`` and ``delete`` rows are *changes*; ``commit`` and ``rollback`` rows are transaction *markers*. The first marker
after a change determines its outcome; without one, the change is pending. A log is ordered by ``seq`` only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, get, last, struct, when

from facetframe.collection import Collection
from facetframe.functions.values import long_array
from facetframe.operators.ranking import with_range_buckets
from facetframe.operators.updates import latest_per_key

ADD = "add"
DELETE = "delete"
COMMIT = "commit"
ROLLBACK = "rollback"
PENDING = "pending"


def changes(log: DataFrame, key: str) -> DataFrame:
    """Return the add and delete entries that have a non-null key."""
    return log.where(col("op").isin(ADD, DELETE) & col(key).isNotNull())


def get_transaction_markers(log: DataFrame) -> DataFrame:
    """Return the commit and rollback entries."""
    return log.where(col("op").isin(COMMIT, ROLLBACK))


def get_added_docs(log: DataFrame, collection: Collection) -> DataFrame:
    """Return the documents that the log adds to ``collection``, using ``seq`` as the version."""
    adds = changes(log, collection.key).where(col("op") == ADD)
    return adds.drop("op", collection.version_field).withColumnRenamed(
        "seq", collection.version_field
    )


def get_latest_changes(log: DataFrame, key: str) -> DataFrame:
    """Return the latest change for each key, ignoring transaction markers."""
    return latest_per_key(changes(log, key), key, "seq")


def get_latest_commits(log: DataFrame, key: str) -> DataFrame:
    """Return the ``seq`` of the latest committed change for each key that has one. Reads only three columns."""
    return _get_committed_changes(log, key).groupBy(key).agg(F.max("seq").alias("seq"))


def diff_latest_commits(earlier_log: DataFrame, log: DataFrame, key: str) -> DataFrame:
    """Return the keys whose :func:`get_latest_commits` result differs between ``log`` and its subset ``earlier_log``.

    Each row has ``seq``, ``earlier_seq`` and ``earlier_op``. A side is null if it has no committed change for the key.
    """
    earlier_commits = latest_per_key(
        _get_committed_changes(earlier_log, key).select(key, "seq", "op"), key, "seq"
    )
    joined = get_latest_commits(log, key).join(
        earlier_commits.toDF(key, "earlier_seq", "earlier_op"), key, "full"
    )
    return joined.where(~col("seq").eqNullSafe(col("earlier_seq")))


def get_entries_by_seq(log: DataFrame, seq_numbers: DataFrame) -> DataFrame:
    """Return the deduplicated entries of ``log`` whose ``seq`` appears in ``seq_numbers``."""
    return log.dropDuplicates(["seq"]).join(
        seq_numbers.select("seq"), "seq", "left_semi"
    )


def resolve_change_outcomes(log: DataFrame, key: str) -> DataFrame:
    """Return each distinct change as ``seq, op, key`` with its outcome (``fate``) and the deciding ``marker_seq``.

    This is an as-of join. The number of markers grows with the log and a single transaction may be huge, so the
    log is bucketed into ``seq`` ranges that are scanned backwards in parallel. Only the first marker of each range
    is collected to the driver, to resolve the changes at the end of earlier ranges.
    """
    entries = log.where(col("op").isin(ADD, DELETE, COMMIT, ROLLBACK)).select(
        "seq", "op", key
    )
    bucketed = with_range_buckets(entries, "seq", "_range")
    marker = struct("seq", (col("op") == COMMIT).cast("bigint").alias("commits"))
    first_markers = dict(
        get_transaction_markers(bucketed).groupBy("_range").agg(F.min(marker)).collect()
    )
    next_markers = [None] * max(first_markers, default=0)
    for index in reversed(range(len(next_markers))):
        next_markers[index] = first_markers.get(index + 1) or next_markers[index + 1]
    next_after_range = struct(
        *(
            get(long_array([row[name] for row in next_markers]), "_range").alias(name)
            for name in ("seq", "commits")
        )
    )

    is_marker = col("op").isin(COMMIT, ROLLBACK)
    desc_window = (
        Window.partitionBy("_range")
        .orderBy(desc("seq"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    next_in_range = last(when(is_marker, marker), ignorenulls=True).over(desc_window)
    resolved = (
        bucketed.distinct()
        .withColumn("_next", coalesce(next_in_range, next_after_range))
        .where(~is_marker)
    )
    commit_flag = col("_next.commits")
    outcome = (
        when(commit_flag == 1, COMMIT)
        .when(commit_flag == 0, ROLLBACK)
        .otherwise(PENDING)
    )
    return resolved.select(
        "seq", "op", key, outcome.alias("fate"), col("_next.seq").alias("marker_seq")
    )


def _get_committed_changes(log: DataFrame, key: str) -> DataFrame:
    return changes(resolve_change_outcomes(log, key), key).where(col("fate") == COMMIT)
