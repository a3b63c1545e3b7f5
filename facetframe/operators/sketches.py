"""Approximate aggregations with documented error bounds, for fields where an exact result needs too large a shuffle."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    percentile_approx,
    xxhash64,
)

from facetframe.collection import Collection
from facetframe.errors import InvalidRequest
from facetframe.operators.facets import explode_facet_values
from facetframe.plans.ordering import sort_value
from facetframe.scratch import checkpoint

_HLL_BUCKET_BITS = 14


def estimate_group_counts(
    hits: Collection, by: str, groups: Mapping[str, str]
) -> DataFrame:
    """Return the exact ``doc_count`` and approximate distinct counts for each ``facet_value`` of ``by``.

    ``groups`` maps each output column to the field whose distinct values it counts; null counts as one value. The
    HyperLogLog sketches have a standard error of about 0.8 percent and are nearly exact at low cardinalities.
    """
    # Hash first so that nulls and empty strings are counted; the sketch would otherwise skip both.
    columns = {name: hits.field(field).column for name, field in groups.items()}
    hashes = [
        xxhash64(column.isNull(), column).alias(name)
        for name, column in columns.items()
    ]
    estimates = [
        hll_sketch_estimate(hll_sketch_agg(name, _HLL_BUCKET_BITS)).alias(name)
        for name in groups
    ]
    return (
        explode_facet_values(hits, [by], *hashes)
        .groupBy("facet_value")
        .agg(count("*").alias("doc_count"), *estimates)
    )


def estimate_percentiles(
    hits: Collection,
    field: str,
    by: str,
    percentiles: Mapping[str, float],
    rank_error: float = 0.0005,
) -> DataFrame:
    """Return the exact ``value_count`` and approximate ``percentiles`` of ``field`` for each ``facet_value`` of ``by``.

    Each estimate is an actual value of the field whose rank is off by at most ``rank_error`` times the count.
    """
    values = explode_facet_values(
        hits, [by], sort_value(hits.field(field)).alias("_value")
    ).dropna(subset="_value")
    estimates = percentile_approx(
        "_value", list(percentiles.values()), math.ceil(1 / rank_error)
    )
    summary = values.groupBy("facet_value").agg(
        count("*").alias("value_count"), estimates.alias("_estimates")
    )
    percentile_cols = [
        col("_estimates")[index].alias(name) for index, name in enumerate(percentiles)
    ]
    return summary.select("facet_value", "value_count", *percentile_cols)


def find_heavy_hitters(
    hits: Collection, fields: Sequence[str], share: float, error: float
) -> DataFrame:
    """Return ``field_name, facet_value, est_count`` for every value that occurs in at least ``share`` of the hits.

    Values with a frequency below ``share - error`` are never returned, and each count is off by at most ``error``
    times the number of hits.

    Each Arrow batch is counted exactly and emits only the values whose count exceeds ``error`` times the batch size.
    The total undercount across batches therefore stays within the error bound, and the long tail of rare values
    is never shuffled.
    """
    if not 0 < error < share <= 1:
        raise InvalidRequest("the error must be positive and below the share")
    field_names = list(dict.fromkeys(fields))

    def count_frequent_values(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {
                "field_name": pa.string(),
                "facet_value": pa.string(),
                "est_count": pa.int64(),
            }
        )
        for batch in batches:
            yield pa.record_batch([[None], [None], [batch.num_rows]], schema=schema)
            for name, list_array in zip(field_names, batch.columns):
                counts = pc.value_counts(list_array.flatten().drop_null())
                frequent = counts.filter(
                    pc.greater(counts.field("counts"), error * batch.num_rows)
                )
                yield pa.record_batch(
                    [
                        [name] * len(frequent),
                        frequent.field("values"),
                        frequent.field("counts"),
                    ],
                    schema=schema,
                )

    values_df = hits.docs.select(
        *(
            hits.field(name).facet_values().alias(f"_of{index}")
            for index, name in enumerate(field_names)
        )
    )
    partial_counts = values_df.mapInArrow(
        count_frequent_values, "field_name string, facet_value string, est_count bigint"
    )
    counts = checkpoint(
        partial_counts.groupBy("field_name", "facet_value").agg(
            F.sum("est_count").alias("est_count")
        )
    )
    is_total = col("field_name").isNull()
    hit_count = counts.where(is_total).agg(F.sum("est_count")).scalar()
    return counts.where(~is_total & (col("est_count") >= (share - error) * hit_count))
