"""Build a training mix from raw documents in five stages: filter, deduplicate, decontaminate, redact and mix.

Each stage takes the Spark session, the previous stage's output and the input data directory. Run the pipeline
with ``spark-submit corpus_pipeline.py DATA_DIR OUT_DIR``.

Every stage processes texts of any length without truncation and returns empty output for empty input. Extra columns
pass through regardless of their names, except that redaction recomputes ``n_chars`` and mixing sets ``epoch``.
"""

from __future__ import annotations

import argparse
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from facetframe.llm.decontamination import find_contamination
from facetframe.llm.mixing import mix_sources, explode_copies
from facetframe.llm.pii import redact_personal_data, train_tagger
from facetframe.llm.pii_examples import generate_synthetic_examples
from facetframe.llm.quality_classifier import score_quality, train_quality_model
from facetframe.llm.queries import (
    assign_cyclic_weights,
    read_table,
    with_size_and_diversity,
)
from facetframe.llm.secret_examples import generate_synthetic_findings
from facetframe.llm.secret_scan import redact_secrets, train_forest
from facetframe.llm.simhash import drop_near_duplicates
from facetframe.scratch import new_scratch_path
from facetframe.session import build_session
from facetframe.sources.folders import HadoopDirectory


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on ``docs`` and filter out the documents it rejects.

    Texts that are null or have no words are dropped. Only the text is scored, so duplicate rows get the same result.
    """
    return (
        score_quality(_select_with_row_struct(docs), train_quality_model(docs))
        .where("kept")
        .select("row.*")
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping only the row with the smallest id in each group.

    Null ids sort last, and a hash breaks ties. Texts that are null or have no words form a single group.
    """
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the benchmark by 5% or more, measured with word 13-grams.

    Texts that are null or have no words are kept. Only the text is checked, so duplicate rows get the same result.
    """
    flagged_df = find_contamination(
        _select_with_row_struct(docs),
        read_table(spark, sf_dir, "benchmark"),
        window=13,
        min_percent=5,
    )
    return flagged_df.where(~col("contaminated")).select("row.*")


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets and PII with placeholders naming their type, and recompute ``n_chars``.

    All rows are kept, including duplicates. A null text stays null and gets a null ``n_chars``.
    """
    # Redact secrets first, because part of a secret may look like a card number or an email address.
    without_secrets_df = redact_secrets(
        docs, train_forest(generate_synthetic_findings(spark)), path="source"
    )
    redacted_df = redact_personal_data(
        without_secrets_df, train_tagger(generate_synthetic_examples(spark))
    )
    return redacted_df.withColumn("n_chars", length("text").cast("bigint"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources by weight, using the input's total word count as the budget.

    Returns one row per selected document and ``epoch``. Texts that are null or have no words are never selected.
    A null source is treated as its own source, and duplicate rows are selected together.
    """
    sized_df = with_size_and_diversity(
        _select_with_row_struct(docs, "doc_id", "source")
    )
    mixed_df = explode_copies(
        mix_sources(
            sized_df, assign_cyclic_weights(docs), max_epochs=3, quality="variety"
        )
    )
    return mixed_df.select(
        col("row").withField("epoch", col("epoch")).alias("row")
    ).select("row.*")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", drop_contaminated),
    ("pii_redaction", redact),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the training mix.

    Each stage is checkpointed as Parquet under ``out_dir``, or in a new directory under ``spark.checkpoint.dir``, and
    read back by the next, so losing an executor recomputes at most part of one stage. Rerunning with the same
    ``out_dir`` resumes after the completed stages, so use a new directory for new input. Partial output from an
    interrupted stage is left in place, and the retry is written to a sibling directory such as ``pii_redaction.2``.
    """
    output_root = HadoopDirectory(spark, out_dir or new_scratch_path(spark, "corpus"))
    docs = read_table(spark, sf_dir, "documents")
    is_resuming = True
    for name, stage in STAGES:
        latest_dir, next_dir = _get_attempt_dirs(output_root, name)
        is_resuming = (
            is_resuming
            and latest_dir is not None
            and output_root.has(f"{latest_dir}/_SUCCESS")
        )
        if not is_resuming:
            stage(spark, docs, sf_dir).write.parquet(f"{output_root.path}/{next_dir}")
        docs = spark.read.parquet(
            f"{output_root.path}/{latest_dir if is_resuming else next_dir}"
        )
    return docs


def _get_attempt_dirs(
    output_root: HadoopDirectory, stage_name: str
) -> tuple[str | None, str]:
    """Return the directory names of a stage's latest attempt (``None`` if it never ran) and its next attempt."""
    latest_dir = None
    for attempt in count(1):
        dir_name = stage_name if attempt == 1 else f"{stage_name}.{attempt}"
        if not output_root.has(dir_name):
            return latest_dir, dir_name
        latest_dir = dir_name


def _select_with_row_struct(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Select an operator's inputs plus a ``row`` struct that keeps the original columns from being overwritten."""
    return docs.select("text", *required_cols, struct("*").alias("row"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "out_dir", help="gets one table per stage; a stopped run goes on where it was"
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    options = parser.parse_args()
    print(
        run(build_session(options.local), options.data_dir, options.out_dir).count(),
        "rows in the mix",
    )
