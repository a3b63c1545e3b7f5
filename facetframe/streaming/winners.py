"""Stateful stream deduplication that selects the change with the highest ``seq`` for each key.

The state store holds one sequence number per key and no documents. Each micro-batch costs one state lookup per key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct
from pyspark.sql.streaming import StreamingQuery

from facetframe.operators import changelog
from facetframe.operators.updates import latest_per_key
from facetframe.streaming.runner import Pace, start


def start_latest_change_stream(
    changelog_df: DataFrame,
    key: str,
    apply_changes: Callable[[DataFrame], object],
    path: str,
    pace: Pace,
) -> StreamingQuery:
    """Call ``apply_changes`` on each micro-batch's latest add or delete per key, skipping superseded changes.

    A change may be applied twice in a row if it is redelivered or its batch is replayed after a restart.
    """
    changes_df = changelog.changes(changelog_df, key)
    max_seq_df = changes_df.groupBy(key).agg(F.max("seq").alias("seq"))

    def process_batch(batch_df: DataFrame, _: int) -> None:
        # Each key's max ``seq`` arrives as a row with a null ``op``, so only a change with that ``seq`` outranks it.
        latest_df = latest_per_key(
            batch_df.withColumn("_rank", struct("seq", "op")), key, "_rank"
        )
        apply_changes(latest_df.dropna(subset="op").drop("_rank"))

    return start(
        changes_df.unionByName(max_seq_df, allowMissingColumns=True),
        process_batch,
        path,
        pace,
        "update",
    )
