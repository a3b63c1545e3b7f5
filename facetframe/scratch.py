"""Scratch space and checkpointing on shared storage, so that data survives executor loss."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    scratch_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or checkpoint_dir
    if not scratch_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        scratch_dir = tempfile.mkdtemp(prefix="facetframe-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch directory."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and truncate its lineage."""
    get_scratch_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(
    df: DataFrame, *metrics: Column, keep: Column | None = None
) -> tuple[DataFrame, list]:
    """Like :func:`checkpoint`, but also return numeric aggregates computed in the same pass.

    If a ``keep`` filter is given, the metrics cover all rows but only matching rows are checkpointed.
    """
    observed_df = df.observe(
        "measures", *(metric.alias(f"m{index}") for index, metric in enumerate(metrics))
    )
    observed_df = observed_df if keep is None else observed_df.where(keep)
    checkpointed_df = checkpoint(observed_df)
    # Read metrics from the query execution: an Observation would wait for a listener event, which Spark may drop.
    metric_values = (
        observed_df._jdf.queryExecution().observedMetrics().apply("measures")
    )
    return checkpointed_df, [metric_values.get(index) for index in range(len(metrics))]
