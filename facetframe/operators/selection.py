"""Sampling-based selection of a rank range without a full sort (Floyd and Rivest, 1975)."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, when

from facetframe.scratch import checkpoint, checkpoint_with_metrics

SAMPLED_SHARE = 0.01
DEVIATIONS = 5
"""Safety margin on each side of the requested rank range, in standard deviations of the sampling error."""

_BELOW, _BETWEEN, _ABOVE = -1, 0, 1


def narrow_to_rank_range(
    rows: DataFrame,
    key: Column,
    start: int,
    stop: int,
    add_row_numbers: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, int]:
    """Return a range of ``rows`` covering ranks ``(start, stop]`` by ascending ``key``, along with its offset.

    Lower and upper bounds are estimated from a sample of the keys, to which ``add_row_numbers`` must add a ``pos``
    column. A single pass then counts the rows outside the bounds and keeps those between them, which includes on the
    order of ``100 * sqrt(stop)`` extra rows. The counts verify that the range covers the requested ranks. If it does
    not because of sampling error, all rows are returned.
    """
    sample_df = add_row_numbers(
        checkpoint(rows.sample(SAMPLED_SHARE, seed=0).select(key.alias("key")))
    )

    def estimate_bound(rank: int, direction: int) -> Column:
        expected_pos = rank * SAMPLED_SHARE
        bound_pos = round(
            expected_pos + direction * DEVIATIONS * (math.sqrt(expected_pos) + 1)
        )
        return sample_df.where(col("pos") == bound_pos).select("key").scalar()

    # A bound beyond either end of the sample is null and excludes no rows.
    bucket = (
        when(key < estimate_bound(start, _BELOW), _BELOW)
        .when(key > estimate_bound(stop, _ABOVE), _ABOVE)
        .otherwise(_BETWEEN)
    )
    counts = [count_if(col("_side") == label) for label in (_BELOW, _BETWEEN, _ABOVE)]
    labeled_df = rows.withColumn("_side", bucket)
    in_range_df, (num_below, num_between, num_above) = checkpoint_with_metrics(
        labeled_df, *counts, keep=col("_side") == _BETWEEN
    )
    covers_range = num_below <= start and (
        num_below + num_between >= stop or not num_above
    )
    return (in_range_df.drop("_side"), num_below) if covers_range else (rows, 0)
