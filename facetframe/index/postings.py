"""Build the tables of a text index: positional postings, the vocabulary, and the vocabulary's trigrams."""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    explode,
    flatten,
    inline,
    least,
    lit,
    octet_length,
    pmod,
    rand,
    regexp_extract_all,
    spark_partition_id,
    transform,
    try_divide,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructField, StructType

from facetframe.collection import Collection
from facetframe.fields import Field
from facetframe.functions.shipping import ship_with_tasks
from facetframe.functions.text import is_like, tokens
from facetframe.index.inversion import NUM_SALTS, PartitionBound, invert
from facetframe.operators.terms import ALL_TEXTS_TERM
from facetframe.sources.store import FILE

TERM_SORT_COLUMNS = ("term", "field_name")
"""Columns that postings are sorted by."""

_NGRAM_SIZE = 3
_SAMPLES_PER_FILE = 100
_MAX_SAMPLES = 1_000_000
# Rough estimate used to size the sample and the tasks. The file count is derived from the sample itself.
_TEXT_BYTES_PER_POSTING = 8
# Target postings per task, measured in output files. A lower value would produce more, smaller shuffle blocks.
_FILES_PER_TASK = 3


def build_postings(collection: Collection, version: Column) -> DataFrame:
    """Return one row per text and distinct token: ``term, field_name, key, version, frequency, positions, field_length``.

    Positions are 1-based. Every text, even a null one, also gets an ``ALL_TEXTS_TERM`` row, so those rows enumerate
    the documents. In a list field, a one-position gap between texts prevents phrases from matching across them. Tokens
    are grouped in the task that reads the text, so no shuffle is needed.
    """
    return _build_posting_lists(collection, version).select(
        *TERM_SORT_COLUMNS, inline("postings")
    )


def build_sorted_postings(
    collection: Collection, version: Column, postings_per_file: int
) -> DataFrame:
    """Like :func:`build_postings`, but range-partitioned and sorted by ``TERM_SORT_COLUMNS``.

    Each partition has up to about ``postings_per_file`` rows. Postings are shuffled and sorted as lists, one per term
    and input batch. Range bounds come from a sample of the texts, because ``repartitionByRange`` would tokenize every
    text twice and weight all lists equally regardless of length. A frequent term can span partitions, in which case
    it is split by a salt: a hash of the key, stored in the ``lane`` column.

    A task that shuffles to many files buffers all its lists in memory, where they are many times larger than the
    source texts. The input is therefore repartitioned first if any partition would produce more than a few files'
    worth of postings.
    """
    length_estimate, max_fraction = _estimate_size_and_skew(collection)
    bounds, sample_estimate = _sample_file_bounds(
        collection, length_estimate, postings_per_file
    )
    # The sample estimate is better for short words. The length estimate is better for repeated words, whose postings
    # have many positions.
    num_tasks = max(length_estimate, sample_estimate) / (
        _FILES_PER_TASK * postings_per_file
    )
    texts = (
        _repartition_by_key(collection, math.ceil(num_tasks))
        if num_tasks * max_fraction > 1
        else collection.spread()
    )
    posting_lists = _build_posting_lists(texts, version, bounds).repartitionById(
        len(bounds) + 1, "file"
    )
    return posting_lists.sortWithinPartitions(*TERM_SORT_COLUMNS).select(
        *TERM_SORT_COLUMNS, inline("postings")
    )


def compute_term_stats(postings: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Compute scoring statistics per ``term`` and ``field_name``, plus two extrema that bound the term's score."""
    return postings.groupBy("term", "field_name", *extra_group_cols).agg(
        count_if(col("frequency") > 0).alias("doc_count"),
        F.sum("frequency").alias("occurrences"),
        F.max("frequency").alias("top_frequency"),
        F.min(try_divide("field_length", "frequency")).alias("least_spacing"),
    )


def build_vocabulary(postings_with_file: DataFrame) -> DataFrame:
    """Run :func:`compute_term_stats` per postings file, so the vocabulary also records which files contain a term."""
    return compute_term_stats(postings_with_file, FILE).orderBy("term", "field_name")


def build_trigrams(vocabulary: DataFrame) -> DataFrame:
    """Return one ``gram, term`` row per distinct trigram of each term, with terms padded by a space at both ends."""
    terms = vocabulary.select("term").distinct()
    grams = regexp_extract_all(
        concat(lit(" "), "term", lit(" ")), lit(f"(?=(.{{{_NGRAM_SIZE}}}))."), 1
    )
    return terms.select(explode(array_distinct(grams)).alias("gram"), "term").orderBy(
        "gram", "term"
    )


def expand_wildcard(
    pattern: str, trigrams: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Return every ``term`` that matches a lowercase wildcard pattern, with no limit on the number of expansions.

    Only terms containing all trigrams of the pattern's literal parts are checked. If the pattern has no trigrams, the
    whole vocabulary is scanned.
    """
    parts = re.split(r"[*?]", f" {pattern} ")
    grams = sorted(
        {
            part[start : start + _NGRAM_SIZE]
            for part in parts
            for start in range(len(part) - _NGRAM_SIZE + 1)
        }
    )
    is_match = is_like(col("term"), pattern) & (col("term") != ALL_TEXTS_TERM)
    if not grams:
        return vocabulary.where(is_match).select("term").distinct()
    gram_counts = trigrams.where(col("gram").isin(grams)).groupBy("term").count()
    return gram_counts.where((col("count") == len(grams)) & is_match).select("term")


def _build_posting_lists(
    collection: Collection, version: Column, bounds: Sequence[PartitionBound] = ()
) -> DataFrame:
    names = list(collection.text_fields)
    key = collection.field(collection.key).column
    token_cols = [
        _tokenize_with_end_marker(collection.field(name)).alias(f"tokens{i}")
        for i, name in enumerate(names)
    ]
    docs = collection.docs.select(
        key.alias("key"),
        version.alias("version"),
        _lane(key).alias("lane"),
        *token_cols,
    )
    doc_fields = [
        StructField(name, docs.schema[name].dataType) for name in ("key", "version")
    ]
    posting_type = StructType(
        [
            *doc_fields,
            *StructType.fromDDL(
                "frequency int, positions array<int>, field_length int"
            ),
        ]
    )
    schema = StructType.fromDDL("term string, field_name string, file int").add(
        "postings", ArrayType(posting_type)
    )
    ship_with_tasks(invert)
    return docs.mapInArrow(
        partial(invert, names=names, mark=ALL_TEXTS_TERM, bounds=bounds), schema
    )


def _estimate_doc_postings(collection: Collection) -> Column:
    text_cols = [collection.field(name).column for name in collection.text_fields]
    return (
        len(text_cols)
        + octet_length(concat_ws(" ", *text_cols)) / _TEXT_BYTES_PER_POSTING
    )


def _estimate_size_and_skew(collection: Collection) -> tuple[float, float]:
    """Return the posting count estimated from text lengths, and the fraction of it in the largest partition."""
    doc_estimates = collection.docs.select(
        _estimate_doc_postings(collection).alias("guess")
    )
    partition_estimates = doc_estimates.groupBy(spark_partition_id()).agg(
        F.sum("guess").alias("guess")
    )
    total, largest = partition_estimates.agg(F.sum("guess"), F.max("guess")).first()
    return (total, largest / total) if total else (0.0, 0.0)


def _repartition_by_key(collection: Collection, num_tasks: int) -> Collection:
    """Hash-partition by key, because round-robin repartitioning makes Spark sort each task's rows first."""
    cores = collection.docs.sparkSession.sparkContext.defaultParallelism
    return collection.with_docs(
        collection.docs.repartition(
            max(num_tasks, cores), collection.field(collection.key).column
        )
    )


def _sample_file_bounds(
    collection: Collection, estimated_postings: float, postings_per_file: int
) -> tuple[list[PartitionBound], float]:
    """Return the lower bound of every file except the first, and the approximate posting count.

    Targets at least one file per core. Both results come from a sample, which affects only the file layout.
    """
    docs = collection.docs
    cores = collection.docs.sparkSession.sparkContext.defaultParallelism
    stride = max(
        min(estimated_postings / cores, postings_per_file) / _SAMPLES_PER_FILE,
        estimated_postings / _MAX_SAMPLES,
        1.0,
    )

    # Long texts are sampled at a higher rate and their postings at a lower one, so each sample represents ``stride``
    # postings.
    probability = least(_estimate_doc_postings(collection) / stride, lit(1.0))
    sample_df = build_postings(
        collection.with_docs(docs.where(rand(0) < probability)), probability
    )
    sample_df = sample_df.withColumnRenamed("version", "chance").where(
        rand(1) * col("chance") * stride < 1
    )
    samples = sorted(
        map(
            tuple,
            sample_df.select(
                concat_ws(" ", *TERM_SORT_COLUMNS), _lane(col("key"))
            ).collect(),
        )
    )
    file_count = min(
        max(math.ceil(len(samples) * stride / postings_per_file), cores), len(samples)
    )
    return [samples[len(samples) * i // file_count] for i in range(1, file_count)], len(
        samples
    ) * stride


def _lane(key: Column) -> Column:
    return pmod(xxhash64(key), lit(NUM_SALTS))


def _tokenize_with_end_marker(field: Field) -> Column:
    """Tokenize a text, or each text in a list, and append ``ALL_TEXTS_TERM`` as an end marker."""
    if not field.is_list:
        return array_append(field.tokens(), ALL_TEXTS_TERM)
    flat_tokens = flatten(
        transform(field.column, lambda text: array_append(tokens(text), ALL_TEXTS_TERM))
    )
    return array_append(coalesce(flat_tokens, array()), ALL_TEXTS_TERM)
