"""Read a published snapshot of a text index, loading only the data needed for a query's terms."""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import replace
from functools import cached_property
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from facetframe.errors import CollectionNotFound
from facetframe.index.matching import QueryTerms, FieldTerm, aggregate_postings
from facetframe.index.postings import compute_term_stats, expand_wildcard
from facetframe.operators.joins import ROWS_PER_TASK_CONF, LookupTable, get_join_conf
from facetframe.operators.terms import ALL_TEXTS_TERM
from facetframe.sources.store import FILE, DataFile, StoredTable, collect_data_files

VOCABULARY = "vocabulary"
TRIGRAMS = "trigrams"
RECENT = "recent"
OF_COMMIT = "of_commit"
MERGED_THROUGH = "merged_through"
GENERATION = "generation"


class TermStats(NamedTuple):
    """One term's statistics from :func:`~facetframe.index.postings.compute_term_stats`. Unknown terms use the defaults."""

    doc_count: int = 0
    occurrences: int = 0
    top_frequency: int = 0
    least_spacing: float = 1.0

    @classmethod
    def summed(cls, rows: list[Row]) -> TermStats:
        non_empty = [row for row in rows if row.doc_count]
        aggregators = zip((sum, sum, max, min), cls._fields)
        return (
            cls(*(agg(row[name] for row in non_empty) for agg, name in aggregators))
            if non_empty
            else cls()
        )


class TextIndex:
    """A snapshot of the index in ``table``, as published when this object is created.

    The index has two parts. *Main* postings are sorted by term across files and have a vocabulary. *Recent* postings
    cover documents that have changed since, with one generation number per batch of changes. A key's latest generation
    supersedes all its other postings. A deleted key has a tombstone: a latest generation with a null version.
    """

    def __init__(self, table: StoredTable):
        self.table = table
        # Read the recent snapshot before the main one, so a concurrent merge cannot cause a generation to be missed.
        recent = table.beside(RECENT).snapshot()
        self.main = table.snapshot()
        if not self.main.number:
            raise CollectionNotFound(
                f"no text index has been published at {table.path}"
            )
        self.recent = (
            recent if recent.number > self.main.notes[MERGED_THROUGH] else None
        )
        self.key, self.text_fields = self.main.roles["key"], list(
            self.main.roles["text_fields"]
        )
        self._entries: dict[FieldTerm, list[Row]] = {}
        self._figures: dict[FieldTerm, TermStats] = {}
        self._fitting: dict[str, LookupTable] = {}

    @property
    def of_commit(self) -> int | None:
        """The collection commit that this index reflects, or ``None`` if a stream has updated the index since."""
        return (self.recent or self.main).notes[OF_COMMIT]

    def listing(self) -> DataFrame:
        """Return all postings except ``ALL_TEXTS_TERM`` rows, using the collection's key and version column names."""
        renames = {"key": self.key, "version": self.main.roles["version_field"]}
        return (
            self.postings()
            .where(col("term") != ALL_TEXTS_TERM)
            .withColumnsRenamed(renames)
        )

    def postings(self, query_terms: QueryTerms | None = None) -> DataFrame:
        """Return the current postings for ``query_terms`` (default: all terms), skipping main files with no match."""
        main_df = (
            self.table.read(self.main)
            if query_terms is None
            else self._main_postings(query_terms)
        )
        if not self.recent:
            return main_df
        recent_df = (
            self._recent_postings
            if query_terms is None
            else self._recent_postings.where(query_terms.condition())
        )
        is_current = (col(GENERATION) == col("_latest")) & col("version").isNotNull()
        current_df = (
            self._changed.join(recent_df).where(is_current).select(main_df.columns)
        )
        return self._changed.screened_join(main_df, "left_anti").union(current_df)

    def gathered(
        self, query_terms: QueryTerms, keys: LookupTable | None = None
    ) -> DataFrame:
        """Return term vectors for ``query_terms``, optionally restricted to ``keys``.

        Rows are produced by :func:`~facetframe.index.matching.aggregate_postings`. Each task sorts all the postings it
        aggregates, and one scan task can read millions of postings for a frequent word. If there are too many for one
        task, they are first repartitioned by key, with the partition count scaled to the number of postings.
        """
        postings = self.postings(query_terms)
        if keys:
            postings = keys.screened_join(keys.narrowed(postings), "left_semi")
        num_tasks = math.ceil(
            self._most_rows(postings, query_terms, keys)
            / get_join_conf(postings, ROWS_PER_TASK_CONF)
        )
        if num_tasks > 1:
            postings = postings.repartition(
                max(num_tasks, self.table.spark.sparkContext.defaultParallelism), "key"
            )
        return aggregate_postings(postings, self.text_fields, query_terms.has_phrases)

    def figures(self, words: Iterable[FieldTerm]) -> dict[FieldTerm, TermStats]:
        """Return exact statistics for ``words``, plus the totals for their fields under ``ALL_TEXTS_TERM``."""
        words = {
            pair
            for name, word in words
            for pair in ((name, word), (name, ALL_TEXTS_TERM))
        }
        if uncached := words - self._figures.keys():
            recomputed = self.recent and _group_by_term(
                compute_term_stats(self.postings(QueryTerms(uncached))), uncached
            )
            rows_by_term = recomputed or self._looked_up(uncached)
            self._figures |= {
                word: TermStats.summed(rows_by_term[word]) for word in uncached
            }
        return {word: self._figures[word] for word in words}

    def statistics(self, words: Iterable[FieldTerm]) -> DataFrame:
        """Return :meth:`figures` in the schema of :func:`~facetframe.operators.terms.word_statistics`, for scoring."""
        schema = pa.schema(
            {
                "field_name": "string",
                "term": "string",
                "doc_count": "int64",
                "occurrences": "int64",
            }
        )
        rows = [
            dict(zip(schema.names, (*word, *stats)))
            for word, stats in self.figures(words).items()
        ]
        return self.table.spark.createDataFrame(pa.Table.from_pylist(rows, schema))

    def _main_postings(self, query_terms: QueryTerms) -> DataFrame:
        files = {
            DataFile(*entry[FILE])
            for entries in self._looked_up(query_terms.words).values()
            for entry in entries
        }
        # Prefix patterns and ranges are range scans of the sorted vocabulary. Other patterns use the trigram index.
        unanchored = {
            (name, pattern)
            for name, pattern in query_terms.patterns
            if pattern[0] in "*?"
        }
        range_terms = replace(
            query_terms, words=set(), patterns=query_terms.patterns - unanchored
        )
        if range_terms.patterns or range_terms.ranges:
            files.update(
                collect_data_files(
                    self._part(VOCABULARY).where(range_terms.condition())
                )
            )
        expansions = {}
        for name, pattern in unanchored:
            terms = self._terms_like(pattern)
            field_vocabulary = terms.narrowed(
                self._part(VOCABULARY).where(col("field_name") == name)
            )
            files.update(
                collect_data_files(terms.screened_join(field_vocabulary, "left_semi"))
            )
            if terms.few_keys is not None:
                expansions[pattern] = terms.few_keys
        return self.table.read(self.main, sorted(files)).where(
            query_terms.condition(expansions)
        )

    def _most_rows(
        self, postings: DataFrame, query_terms: QueryTerms, keys: LookupTable | None
    ) -> int:
        """Return an upper bound on the row count of ``postings``.

        Main postings of exact words are counted from cached vocabulary entries. Anything else requires a Spark job.
        """
        if (
            self.recent
            or query_terms.patterns
            or query_terms.ranges
            or any(term == ALL_TEXTS_TERM for _, term in query_terms.words)
        ):
            return postings.count()
        doc_counts = (
            TermStats.summed(entries).doc_count
            for entries in self._looked_up(query_terms.words).values()
        )
        return sum(
            min(count, keys.row_count) if keys else count for count in doc_counts
        )

    def _looked_up(self, words: set[FieldTerm]) -> dict[FieldTerm, list[Row]]:
        """Return the vocabulary entries for each word, one per main file that contains it."""
        if uncached := words - self._entries.keys():
            self._entries |= _group_by_term(
                self._part(VOCABULARY).where(QueryTerms(uncached).condition()), uncached
            )
        return {word: self._entries[word] for word in words}

    def _terms_like(self, pattern: str) -> LookupTable:
        if pattern not in self._fitting:
            terms = expand_wildcard(
                pattern, self._part(TRIGRAMS), self._part(VOCABULARY)
            )
            self._fitting[pattern] = LookupTable(terms, ["term"])
        return self._fitting[pattern]

    def _part(self, name: str) -> DataFrame:
        aux_table = self.table.beside(name)
        return aux_table.read(aux_table.snapshot(self.main.notes[name]))

    @cached_property
    def _recent_postings(self) -> DataFrame:
        return (
            self.table.beside(RECENT)
            .read(self.recent)
            .where(col(GENERATION) > self.main.notes[MERGED_THROUGH])
        )

    @cached_property
    def _changed(self) -> LookupTable:
        documents = self._recent_postings.where(col("term") == ALL_TEXTS_TERM)
        return LookupTable(
            documents.groupBy("key").agg(F.max(GENERATION).alias("_latest")), ["key"]
        )


def _group_by_term(
    entries: DataFrame, words: set[FieldTerm]
) -> dict[FieldTerm, list[Row]]:
    rows_by_term = {word: [] for word in words}
    for entry in entries.collect():
        rows_by_term[entry.field_name, entry.term].append(entry)
    return rows_by_term
