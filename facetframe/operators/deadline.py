"""Query execution with a timeout and partial results."""

from __future__ import annotations

import threading
import uuid
from dataclasses import dataclass
from datetime import timedelta

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from facetframe.scratch import new_scratch_path
from facetframe.sources.folders import HadoopDirectory

_CANCEL_INTERVAL_SECONDS = 0.02
# The v2 committer makes a task's files visible on task commit rather than on job commit.
_TASK_COMMIT_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}


@dataclass(frozen=True, eq=False)
class PartialResult:
    """The rows computed before the timeout, and whether the result is complete."""

    rows: DataFrame
    complete: bool


def run_with_timeout(df: DataFrame, timeout: timedelta) -> PartialResult:
    """Write ``df`` to the shared scratch directory, cancel the job after ``timeout``, and return the written rows.

    An incomplete result contains the rows of the input partitions that were fully processed.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    job_tag = f"time-limit-{uuid.uuid4().hex}"
    output_dir = HadoopDirectory(spark, new_scratch_path(spark, "in-time"))
    output_dir.create()
    finished = threading.Event()

    def cancel_on_timeout() -> None:
        wait_seconds = timeout.total_seconds()
        # The write may not have started yet, or may consist of several jobs, so one cancellation is not enough.
        while not finished.wait(wait_seconds):
            sc.cancelJobsWithTag(job_tag)
            wait_seconds = _CANCEL_INTERVAL_SECONDS

    watchdog = threading.Thread(target=cancel_on_timeout, daemon=True)
    sc.addJobTag(job_tag)
    watchdog.start()
    try:
        df.write.options(**_TASK_COMMIT_OPTIONS).parquet(output_dir.path, mode="append")
        complete = True
    except (Py4JJavaError, PySparkException) as error:
        if job_tag not in str(error):
            raise
        complete = False
    finally:
        finished.set()
        watchdog.join()
        sc.removeJobTag(job_tag)
    return PartialResult(
        spark.read.schema(df.schema).parquet(output_dir.path), complete
    )
