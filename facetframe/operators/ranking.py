"""Distributed ranking and pagination that never process an entire table or group in a single task."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import accumulate, pairwise

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    get,
    least,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from facetframe.errors import InvalidRequest
from facetframe.functions.values import long_array
from facetframe.operators.joins import LookupTable
from facetframe.operators.selection import narrow_to_rank_range
from facetframe.scratch import checkpoint

SHALLOW_PAGE_DEPTH = 20_000
"""Pages that end within this many rows use a per-task top-N heap instead of a full sort."""

ANY_DEPTH = 2**63 - 1

_MIN_BUCKETS = 128
_SMALL_LIMIT = 100
# For limits of up to 1,000 rows per group, Spark applies the window group limit before the shuffle.
_DEPTH_CLASSES = (0, _SMALL_LIMIT, 1_000, SHALLOW_PAGE_DEPTH, ANY_DEPTH)
# Above _SMALL_LIMIT, per-task top rows are merged in this many salt buckets before the final merge.
_LANES = 500
_PLACES_PER_PARTITION = 2**33


def page(
    rows: DataFrame,
    order: Sequence[Column],
    start: int,
    size: int | None,
    name: str = "pos",
    key: Column | None = None,
) -> DataFrame:
    """Skip ``start`` rows of a total order and return the next ``size`` (all if ``None``) with 1-based positions.

    Given a ``key`` that ascends in that order, a deep page sorts only the key range that contains it.
    """
    require_no_column_conflicts(rows.columns, name)
    if size is not None and start + size <= SHALLOW_PAGE_DEPTH:
        depth = start + size if size else 0
        if depth > _SMALL_LIMIT:
            candidates = rows.sortWithinPartitions(*order).withColumn(
                name, monotonically_increasing_id()
            )
            candidates = candidates.where(col(name) % _PLACES_PER_PARTITION < depth)
            rows = candidates.withColumn(name, _lane()).repartition(name)
        # The unpartitioned window processes at most SHALLOW_PAGE_DEPTH rows.
        top_rows = rows.orderBy(*order).limit(depth)
        numbered = top_rows.withColumn(
            name, row_number().over(Window.orderBy(*order)).cast("bigint")
        )
        return numbered.where(col(name) > start)
    skipped = 0
    if key is not None and size is not None:
        rows, skipped = narrow_to_rank_range(
            rows, key, start, start + size, lambda keys: number_rows(keys, [col("key")])
        )
    numbered = (
        number_rows(rows, order, name)
        .withColumn(name, col(name) + skipped)
        .where(col(name) > start)
    )
    return numbered if size is None else numbered.where(col(name) <= start + size)


def number_rows(
    rows: DataFrame, order: Sequence[Column], name: str = "pos"
) -> DataFrame:
    """Assign each row its 1-based global row number in a total order.

    Rows are range-partitioned, sorted and numbered within each partition; only per-partition statistics are
    collected to compute the global offsets. Checkpointing pins the sampled range boundaries, so partition sizes
    and local IDs stay consistent after an executor is lost.
    """
    id_columns = {"_part": spark_partition_id(), name: monotonically_increasing_id()}
    # Break ties by source partition so that exact duplicates do not all land in one range partition.
    ordered = rows.withColumn("_part", spark_partition_id()).orderBy(*order, "_part")
    indexed = checkpoint(ordered.withColumns(id_columns))
    partition_stats = sorted(
        indexed.groupBy("_part").agg(F.min(name), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1]["_part"] + 1 if partition_stats else 0)
    position = 1
    for partition_id, first_id, size in partition_stats:
        offsets[partition_id] = position - first_id
        position += size
    return indexed.withColumn(name, col(name) + get(long_array(offsets), "_part")).drop(
        "_part"
    )


def top_n_per_group(
    rows: DataFrame,
    group: Sequence[Column | str],
    order: Sequence[Column],
    limit: int,
    name: str = "pos",
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with their 1-based position in the group.

    To handle skewed groups, the limit is applied per task, then per salt bucket (except for small limits),
    and only then to the whole group. Very large limits use a range-partitioned sort of all rows instead.
    """
    require_no_column_conflicts(rows.columns, name)

    def take_top_n(candidates: DataFrame, *salt_columns: str) -> DataFrame:
        position = row_number().over(
            Window.partitionBy(*group, *salt_columns).orderBy(*order)
        )
        return (
            candidates.withColumn(name, position)
            .where(col(name) <= limit)
            .drop(*salt_columns)
        )

    if limit > SHALLOW_PAGE_DEPTH:
        numbered = number_rows(
            rows.withColumn("_of", struct(*group)), [col("_of"), *order], name
        )
        group_offsets = LookupTable(
            numbered.groupBy("_of").agg((F.min(name) - 1).alias("_before")), ["_of"]
        )
        ranked = group_offsets.join(numbered).withColumn(
            name, col(name) - col("_before")
        )
        return ranked.where(col(name) <= limit).drop("_of", "_before")
    if limit > _SMALL_LIMIT:
        rows = take_top_n(rows.withColumn("_lane", _lane()), "_lane")
    return take_top_n(rows).withColumn(name, col(name).cast("bigint"))


def get_depth_ranges(depths: Iterable[int]) -> list[tuple[int, int]]:
    """Group the positive ``depths`` by ranking strategy and return the minimum and maximum of each group."""
    depths = set(depths)
    depth_classes = (
        [depth for depth in depths if low < depth <= high]
        for low, high in pairwise(_DEPTH_CLASSES)
    )
    return [
        (min(class_depths), max(class_depths))
        for class_depths in depth_classes
        if class_depths
    ]


def top_to_depths(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    depth: Column,
    depths: Iterable[int],
    name: str = "pos",
) -> DataFrame:
    """Like :func:`top_n_per_group`, but with a per-group limit ``depth``, whose value must be one of ``depths``."""
    ranked_dfs = [
        top_n_per_group(
            rows.where(depth.between(min_depth, max_depth)),
            group,
            order,
            max_depth,
            name,
        )
        for min_depth, max_depth in get_depth_ranges(depths) or [(0, 0)]
    ]
    return reduce(DataFrame.union, ranked_dfs).where(col(name) <= depth)


def require_no_column_conflicts(columns: Sequence[str], *names: str) -> None:
    """Raise ``InvalidRequest`` if any of the output column ``names`` would shadow one of ``columns``."""
    if conflicts := {column.lower() for column in columns}.intersection(names):
        raise InvalidRequest(
            f"the field {min(conflicts)} has the name of a result; rename it or leave it out"
        )


def with_range_buckets(rows: DataFrame, number: str, name: str) -> DataFrame:
    """Add an ascending quantile bucket for the column ``number``, using enough buckets to occupy all tasks."""
    num_buckets = max(
        _MIN_BUCKETS, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    quantiles = rows.approxQuantile(
        number,
        [index / num_buckets for index in range(1, num_buckets)],
        0.5 / num_buckets,
    )
    splits = [float("-inf"), *sorted(set(quantiles or [0.0])), float("inf")]
    bucketed = Bucketizer(splits=splits, inputCol=number, outputCol=name).transform(
        rows
    )
    return bucketed.withColumn(name, col(name).cast("int"))


def with_group_row_number(
    rows: DataFrame, group: str, number: str, name: str
) -> DataFrame:
    """Add a 1-based row number within each group, ordered by the unique, non-null numeric column ``number``.

    Each group is split into range buckets of ``number``. Buckets are numbered independently and then offset
    by the cumulative size of the group's preceding buckets.
    """
    bucketed = with_range_buckets(rows, number, "_bucket")
    cumulative_window = Window.partitionBy(group).orderBy("_bucket")
    sizes = bucketed.groupBy(group, "_bucket").agg(count("*").alias("_size"))
    offsets = sizes.select(
        group,
        "_bucket",
        (F.sum("_size").over(cumulative_window) - col("_size")).alias("_shift"),
    )
    position = row_number().over(
        Window.partitionBy(group, "_bucket").orderBy(number)
    ) + col("_shift")
    return (
        bucketed.join(offsets, [group, "_bucket"])
        .withColumn(name, position)
        .drop("_bucket", "_shift")
    )


def with_min_following(
    rows: DataFrame, number: str, value: str, name: str
) -> DataFrame:
    """Add the minimum integer ``value`` over all rows with a greater ``number``, which must be unique and non-null.

    Range buckets of ``number`` are scanned in descending order in parallel, and only their minimums are collected.
    """

    def min_non_null(*values: int | None) -> int | None:
        return min((x for x in values if x is not None), default=None)

    bucketed = with_range_buckets(rows, number, "_bucket")
    bucket_mins = dict(bucketed.groupBy("_bucket").agg(F.min(value)).collect())
    suffix_mins = list(
        accumulate(
            map(bucket_mins.get, range(max(bucket_mins, default=0), 0, -1)),
            min_non_null,
        )
    )[::-1]
    desc_window = (
        Window.partitionBy("_bucket")
        .orderBy(desc(number))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    min_following = least(
        F.min(value).over(desc_window), get(long_array(suffix_mins), "_bucket")
    )
    return bucketed.withColumn(name, min_following).drop("_bucket")


def _lane() -> Column:
    return spark_partition_id() % _LANES
