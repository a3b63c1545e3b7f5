"""SparkSession setup for the CLI and tests. The library also works with any other session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_COMMON_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Clean up checkpoints that are no longer referenced by any DataFrame.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming and iterative jobs rerun the same plans; the default cache size evicts their compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Each streaming query runs in a cloned session, which cannot reuse that code with artifact isolation on.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Keep Arrow batches small: parsed payloads take many times their raw size in Python worker memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

# On a local file system, the default streaming checkpoint file manager spawns several processes per rename.
_LOCAL_CONFIG = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

# Streaming queries keep state for every key or row number seen, which outgrows the default in-memory state store.
_CLUSTER_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    local_cores: int | None = None, extra_config: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session in local mode if ``local_cores`` is given, otherwise on the master set by ``spark-submit``."""
    builder = SparkSession.builder.appName("facetframe").config(map=_COMMON_CONFIG)
    if local_cores:
        builder = builder.master(f"local[{local_cores}]").config(
            "spark.sql.shuffle.partitions", local_cores
        )
        builder = builder.config(map=_LOCAL_CONFIG)
    else:
        builder = builder.config(map=_CLUSTER_CONFIG)
    return builder.config(map=dict(extra_config or {})).getOrCreate()
