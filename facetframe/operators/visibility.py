"""Compute when update requests become visible to searches.

A commit happens at the earliest deadline among the requests that are not yet visible, and publishes everything that
has arrived by then. Each commit therefore determines the next one. To avoid traversing that chain sequentially, every
deadline is linked to the commit that would follow it, and the links are resolved by pointer doubling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, expr, isnull, lit, when

from facetframe.collection import Collection
from facetframe.functions.values import as_utc, epoch
from facetframe.operators.joins import LookupTable
from facetframe.operators.navigation import follow_links
from facetframe.operators.ranking import with_min_following
from facetframe.plans.predicates import sql
from facetframe.scratch import checkpoint
from facetframe.sources.update_requests import OK

VISIBLE = "visible"
PENDING = "pending"
REJECTED = "rejected"


def compute_visibility(requests_df: DataFrame) -> DataFrame:
    """Return ``seq, state, visible_at, trigger_seq, wait_ms`` for each parsed request, based on its ``arrived_at``.

    A request's deadline is its arrival time if it commits, and ``commit_within_ms`` later otherwise. ``trigger_seq``
    is the lowest ``seq`` among the requests whose deadline triggered the commit. Invalid requests are rejected, and
    those that arrive after the last commit are pending.
    """
    microsecond = expr("INTERVAL 1 MICROSECOND")
    since_epoch = (
        as_utc(col("arrived_at"), requests_df.schema["arrived_at"].dataType) - epoch()
    )
    arrival = when(col("status") == OK, call_function("div", since_epoch, microsecond))
    deadline = when(col("commits"), arrival).otherwise(
        arrival + 1000 * col("commit_within_ms")
    )
    timing_df = checkpoint(
        requests_df.select("seq", arrival.alias("instant"), deadline.alias("deadline"))
    )

    commit = col("commit")
    commits_df = LookupTable(
        _find_next_commits(timing_df.dropna(subset="instant")), ["instant"]
    ).join(timing_df, "left")
    triggers_df = (
        commits_df.where(col("deadline") == commit)
        .groupBy(commit)
        .agg(F.min("seq").alias("trigger_seq"))
    )
    joined_df = LookupTable(triggers_df, ["commit"]).join(commits_df, "left")
    return joined_df.select(
        "seq",
        when(isnull("instant"), REJECTED)
        .when(commit.isNull(), PENDING)
        .otherwise(VISIBLE)
        .alias("state"),
        (epoch() + commit * microsecond).alias("visible_at"),
        "trigger_seq",
        call_function("div", commit - col("instant"), lit(1000)).alias("wait_ms"),
    )


def _find_next_commits(timing_df: DataFrame) -> DataFrame:
    """Return the first ``commit`` at or after each ``instant`` that is a request's arrival time or deadline."""
    due_df = timing_df.dropna(subset="deadline").select(
        col("deadline").alias("instant"), lit(True).alias("is_due")
    )
    grouped_events = timing_df.unionByName(due_df, allowMissingColumns=True).groupBy(
        "instant"
    )
    timeline_df = checkpoint(
        grouped_events.agg(
            F.min("deadline").alias("deadline"), F.max("is_due").alias("is_due")
        )
    )

    # Seed the traversal with the known commits: the earliest deadline, and every arrival that is due immediately.
    first_deadline = timeline_df.agg(F.min("deadline")).first()[0]
    is_known_commit = (col("instant") == lit(first_deadline)) | (
        col("instant") == col("deadline")
    )
    links_df = checkpoint(
        with_min_following(timeline_df, "instant", "deadline", "next").where("is_due")
    )
    commits_df = follow_links(
        Collection(links_df, key="instant"), sql(is_known_commit), "next"
    ).select("instant")

    flagged_df = timeline_df.select("instant").join(
        commits_df.withColumn("own", col("instant")), "instant", "left"
    )
    next_commits_df = with_min_following(
        checkpoint(flagged_df), "instant", "own", "next"
    )
    return next_commits_df.select("instant", coalesce("own", "next").alias("commit"))
