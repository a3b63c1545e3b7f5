"""Mix sources to target weights using weighted sampling without replacement.

Each source first contributes as many full epochs as fit in its target. For the remainder, each document gets an
exponential sampling key divided by its quality weight (Efraimidis and Spirakis, *Weighted random sampling with a
reservoir*, 2006), and documents are selected in key order until their cumulative size reaches the target.

The cumulative sum is computed in two stages so that no task sorts an entire source: sizes are summed per key range,
and then per key within the range where the target is reached. This yields one cutoff key per source, which each
document is compared against without shuffling the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    nanvl,
    sequence,
    sqrt,
    struct,
    when,
)

from facetframe.collection import quoted
from facetframe.llm.columns import (
    deterministic_uniform,
    unique_column_name,
    with_struct_fields,
)
from facetframe.operators.joins import LookupTable
from facetframe.scratch import checkpoint

_QUALITY_BOUNDS = (1e-12, 1e12)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget: float | None = None,
    max_epochs: int = 3,
    seed: int = 0,
    key: str = "doc_id",
    source: str = "source",
    size: str = "size",
    quality: str | None = None,
) -> DataFrame:
    """Add each row's ``source_size``, its source's ``target``, its ``copies`` in the mix and their size, ``taken``.

    ``weights`` has the columns ``source`` and ``weight``. The ``budget`` defaults to the corpus size and is allocated
    in proportion to weight. Each target is capped at ``max_epochs`` times the source's size, and the excess is
    redistributed. Each source is within half a document of its target, and the result is deterministic for a given
    input and ``seed``.

    A null source is treated as a regular source. Sources without a positive weight are not sampled, and duplicate
    weights are summed. A null or negative size counts as 0, and such documents are never selected. Documents with a
    null, NaN or non-positive quality are ranked last. Rows with the same id (including null), size and quality tie,
    and are selected together as one document. Empty input produces empty output. Other columns pass through, but
    output columns overwrite existing columns of the same name.
    """
    if max_epochs < 1 or (budget is not None and budget < 0):
        raise ValueError(
            "max_epochs must be at least 1 and the budget must not be negative"
        )
    join_key = _null_safe_join_key(quoted(source))
    doc_size = greatest(quoted(size).cast("bigint"), lit(0))
    sampling_key = _log_sampling_key(
        deterministic_uniform(quoted(key), doc_size, seed=seed),
        quoted(quality) if quality else lit(1.0),
    )
    keyed_docs = checkpoint(
        docs.select(
            join_key.alias("group"), doc_size.alias("size"), sampling_key.alias("draw")
        )
    )

    targets = LookupTable(
        _compute_source_targets(keyed_docs, weights, budget, max_epochs), ["group"]
    )
    plans = targets.table.join(
        _compute_sampling_cutoffs(targets.join(keyed_docs)), "group", "left"
    )

    group_col = unique_column_name(docs, "group")
    plan_col = unique_column_name(docs, "plan")
    lookup = LookupTable(
        plans.select(col("group").alias(group_col), struct("*").alias(plan_col)),
        [group_col],
    )
    plan = col(plan_col)
    in_partial_epoch = (sampling_key < plan.cutoff) | (
        (sampling_key == plan.cutoff) & plan.takes_cutoff
    )
    copies = when(
        doc_size > 0, plan.epochs + when(in_partial_epoch, 1).otherwise(0)
    ).otherwise(0)
    result = struct(
        plan.source_size.alias("source_size"),
        plan.target.alias("target"),
        copies.alias("copies"),
        (copies * doc_size).alias("taken"),
    )
    return with_struct_fields(
        lookup.join(docs.withColumn(group_col, join_key)), result
    ).drop(group_col, plan_col)


def explode_copies(mixed_docs: DataFrame) -> DataFrame:
    """Explode the output of :func:`mix_sources` into one row per copy, with a 1-based ``epoch`` column.

    Rows where ``copies`` is 0 or null are dropped, and empty input produces empty output. Other columns pass through,
    but an existing ``epoch`` column is overwritten.
    """
    epochs = when(col("copies") > 0, sequence(lit(1), col("copies")))
    return mixed_docs.withColumn("epoch", explode(epochs))


def _null_safe_join_key(source: Column) -> Column:
    """Wrap the source in a struct so that null sources match in a join."""
    return struct(source.cast("string").alias("source"))


def _log_sampling_key(uniform: Column, quality: Column) -> Column:
    min_quality, max_quality = map(lit, _QUALITY_BOUNDS)
    weight = least(
        greatest(nanvl(quality.cast("double"), min_quality), min_quality), max_quality
    )
    return log(-log(uniform) / weight)


def _compute_source_targets(
    keyed_docs: DataFrame, weights: DataFrame, budget: float | None, max_epochs: int
) -> DataFrame:
    """Compute each source's target size, split into full ``epochs`` and the remainder, ``wanted``."""
    weight = col("weight").cast("double")
    valid_weights = weights.where((weight > 0) & (weight < float("inf")))
    source_weights = valid_weights.groupBy(
        _null_safe_join_key(col("source")).alias("group")
    ).agg(F.sum(weight).alias("weight"))
    sizes = keyed_docs.groupBy("group").agg(
        F.sum("size").alias("source_size"), count("*").alias("n_docs")
    )
    sources = checkpoint(
        sizes.join(source_weights, "group", "left").fillna({"weight": 0.0})
    )

    source_size = col("source_size")
    max_size = source_size * float(max_epochs)
    target = least(max_size, weight * _solve_size_per_weight(sources, max_size, budget))
    epochs = floor(target / greatest(source_size, lit(1)))
    return sources.withColumns(
        {"target": target, "epochs": epochs, "wanted": target - epochs * source_size}
    )


def _solve_size_per_weight(
    sources: DataFrame, max_size: Column, budget: float | None
) -> float:
    """Find the size per unit weight by water-filling: redistribute the excess until no more sources hit their cap."""
    size_per_weight = 0.0
    while True:
        is_capped = max_size <= col("weight") * size_per_weight
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, max_size)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if not uncapped_weight:
            return size_per_weight
        next_size_per_weight = (
            (total_size if budget is None else budget) - (capped_size or 0.0)
        ) / uncapped_weight
        if next_size_per_weight <= size_per_weight:
            return size_per_weight
        size_per_weight = next_size_per_weight


def _compute_sampling_cutoffs(keyed_docs: DataFrame) -> DataFrame:
    """Find each source's cutoff key, where ``wanted`` is reached, and whether including it gets closer to the target.

    The logarithm of an exponential key has a density below 1 regardless of the weights. For a source with ``n``
    documents, a bucket of width ``1 / sqrt(n)`` therefore holds fewer than ``sqrt(n)`` of them in expectation.
    """
    bucketed = keyed_docs.withColumn("range", floor(col("draw") * sqrt("n_docs")))
    cutoff_ranges = LookupTable(
        _find_cutoff_bucket(bucketed, "range").drop("size"), ["group", "range"]
    )
    cutoffs = _find_cutoff_bucket(cutoff_ranges.join(bucketed.drop("wanted")), "draw")
    include_cutoff = 2 * col("wanted") >= col("size")
    return cutoffs.select(
        "group", col("draw").alias("cutoff"), include_cutoff.alias("takes_cutoff")
    )


def _find_cutoff_bucket(df: DataFrame, bucket_col: str) -> DataFrame:
    """Find each source's bucket where the cumulative size exceeds ``wanted``, and the size still needed from it."""
    buckets = df.groupBy("group", bucket_col).agg(
        F.sum("size").alias("size"), F.max("wanted").alias("wanted")
    )
    preceding_size = F.sum("size").over(
        Window.partitionBy("group").orderBy(bucket_col)
    ) - col("size")
    remaining = buckets.withColumn("wanted", col("wanted") - preceding_size)
    return remaining.where((col("wanted") >= 0) & (col("wanted") < col("size")))
