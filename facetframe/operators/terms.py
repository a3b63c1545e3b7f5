"""Term-level operations on text fields: term counts, spelling suggestions and highlighting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    asc,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    element_at,
    explode,
    floor,
    get,
    greatest,
    inline,
    left,
    length,
    levenshtein,
    lit,
    lower,
    overlay,
    posexplode,
    regexp_extract_all,
    right,
    sequence,
    sort_array,
    stack,
    struct,
    transform,
    when,
)

from facetframe.collection import Collection
from facetframe.errors import InvalidQuery
from facetframe.functions.text import (
    NON_WORD_CHAR,
    WORD_CHAR,
    occurrences,
    tokenize,
    tokens,
)
from facetframe.operators.joins import LookupTable
from facetframe.operators.ranking import top_n_per_group
from facetframe.scratch import checkpoint

ALL_TEXTS_TERM = ""
_LONG_WORD_LENGTH = 18


def term_counts(collection: Collection, fields: Sequence[str]) -> DataFrame:
    """Return the document frequency (``doc_count``) and total ``occurrences`` per ``field_name`` and ``term``."""
    return _aggregate_term_counts(collection, fields).drop("_texts")


def word_statistics(collection: Collection) -> DataFrame:
    """Compute the scoring statistics for all text fields. Store the result to avoid recomputing it on every search.

    The result contains the :func:`term_counts` plus one ``ALL_TEXTS_TERM`` row per field, which holds the number of
    documents with at least one token and the total token count.
    """
    counts = checkpoint(_aggregate_term_counts(collection, collection.text_fields))
    totals = counts.groupBy("field_name").agg(
        lit(ALL_TEXTS_TERM), F.sum("_texts"), F.sum("occurrences")
    )
    return counts.drop("_texts").union(totals)


def suggest_spellings(
    collection: Collection,
    field: str,
    input_df: DataFrame,
    max_distance: int = 2,
    limit: int = 5,
) -> DataFrame:
    """Suggest corrections for terms in the single-column ``input_df`` that are not in the vocabulary of ``field``.

    Returns ``unknown_term, pos, suggestion, distance, doc_count``, ranked by edit distance and then by descending
    document frequency.

    Candidates come from an equi-join on blocking keys that any two terms within ``max_distance`` are guaranteed to
    share, so no match is missed and no cross join is needed. Terms that produce the same key by deleting the same
    positions are equally close via that key, so only the ``limit`` most frequent can rank and only those are joined.
    """
    terms_df = collection.spread().docs.select(
        explode(collection.field(field).facet_values()).alias("suggestion")
    )
    dictionary = checkpoint(
        terms_df.groupBy("suggestion").agg(count("*").alias("doc_count"))
    )
    input_terms = (
        input_df.toDF("text")
        .select(explode(tokens(col("text"))).alias("unknown_term"))
        .distinct()
    )
    unknown_terms = input_terms.join(
        dictionary, col("unknown_term") == col("suggestion"), "left_anti"
    )

    unknown_keys = checkpoint(
        _with_join_keys(unknown_terms, "unknown_term", max_distance, slack=0)
        .drop("_lost")
        .distinct()
    )
    dictionary_keys = _with_join_keys(
        dictionary, "suggestion", max_distance, slack=max_distance
    )
    candidates = LookupTable(unknown_keys.select("_key").distinct(), ["_key"]).join(
        dictionary_keys, "left_semi"
    )
    frequency_order = [desc("doc_count"), asc("suggestion")]
    matches = (
        LookupTable(
            top_n_per_group(candidates, ["_key", "_lost"], frequency_order, limit),
            ["_key"],
        )
        .join(unknown_keys)
        .select("unknown_term", "suggestion", "doc_count")
        .withColumn("distance", levenshtein("unknown_term", "suggestion", max_distance))
        .where(col("distance") >= 0)
        .distinct()
    )
    ranked = top_n_per_group(
        matches, ["unknown_term"], [asc("distance"), *frequency_order], limit
    )
    return ranked.select("unknown_term", "pos", "suggestion", "distance", "doc_count")


def highlight(
    collection: Collection,
    field: str,
    word: str,
    context: int = 40,
    marks: tuple[str, str] = ("<em>", "</em>"),
) -> DataFrame:
    """Return the documents whose ``field`` contains ``word``, with ``match_count`` and ``snippet`` columns.

    The snippet is the first match in its original case, wrapped in ``marks``, with up to ``context`` code points
    of the stored text on either side.
    """
    words = tokenize(word)
    if len(words) != 1:
        raise InvalidQuery(f"{word!r} is not a single word")
    text_field = collection.field(field)
    segments = col("_pieces")
    lower_segments = col("_lowered")
    match_pos = array_position(lower_segments, words[0]).cast("int")
    # Every segment has at least one character, so `context` segments are always enough to fill the context.
    start_pos = greatest(match_pos - context, lit(1))
    before = right(
        array_join(F.slice(segments, start_pos, match_pos - start_pos), ""),
        lit(context),
    )
    after = left(
        array_join(F.slice(segments, match_pos + 1, context), ""), lit(context)
    )
    snippet = concat(
        before, lit(marks[0]), element_at(segments, match_pos), lit(marks[1]), after
    )
    match_info = struct(
        occurrences(lower_segments, words[0]).cast("bigint").alias("match_count"),
        snippet.alias("snippet"),
    )
    return (
        collection.docs.where(lower(text_field.column).contains(words[0]))
        .withColumn(
            "_pieces",
            regexp_extract_all(
                text_field.column, lit(f"{WORD_CHAR}+|{NON_WORD_CHAR}+"), 0
            ),
        )
        .withColumn("_lowered", transform(segments, lambda segment: lower(segment)))
        .select("*", inline(when(match_pos > 0, array(match_info))))
        .drop("_pieces", "_lowered")
    )


def _aggregate_term_counts(collection: Collection, fields: Sequence[str]) -> DataFrame:
    """Aggregate term counts per field.

    Document frequency counts each term's first occurrence in the sorted tokens, which avoids shuffling document keys.
    """
    stack_args = [
        arg
        for name in fields
        for arg in (lit(name), sort_array(collection.field(name).tokens()))
    ]
    stacked_df = collection.spread().docs.select(
        stack(lit(len(fields)), *stack_args).alias("field_name", "_sorted")
    )
    tokens_df = stacked_df.select("*", posexplode("_sorted").alias("_at", "term"))
    is_first_occurrence = ~col("term").eqNullSafe(get("_sorted", col("_at") - 1))
    return tokens_df.groupBy("field_name", "term").agg(
        count_if(is_first_occurrence).alias("doc_count"),
        count("*").alias("occurrences"),
        count_if(col("_at") == 0).alias("_texts"),
    )


def _with_join_keys(
    df: DataFrame, term_col: str, max_edits: int, slack: int
) -> DataFrame:
    """Return one row per ``_key`` that a term could share with an input term whose length differs by at most ``slack``.

    Deletion keys are the most selective, but their number grows rapidly with term length, so long terms use segment
    keys instead. For deletion keys, ``_lost`` records which positions were deleted.
    """
    term = col(term_col)
    short_df = df.where(length(term) - slack < _LONG_WORD_LENGTH)
    long_df = df.where(length(term) + slack >= _LONG_WORD_LENGTH)
    return _with_deletion_keys(short_df, term, max_edits).union(
        _with_segment_keys(long_df, term, max_edits, slack)
    )


def _with_deletion_keys(df: DataFrame, term: Column, max_edits: int) -> DataFrame:
    """Generate symmetric-delete join keys.

    Two terms within ``max_edits`` edits can be made equal by deleting at most that many characters from each.
    """
    key, delete_pos = col("_key"), col("_at")
    df = df.withColumns(
        {"_key": term, "_at": lit(1), "_lost": length(term).cast("string")}
    )
    for _ in range(max_edits):
        # Deleting left to right generates each set of positions once; the position past the end is a no-op.
        df = df.withColumn("_at", explode(sequence(delete_pos, length(key) + 1)))
        shortened_key = overlay(key, lit(""), delete_pos, lit(1))
        df = df.withColumns(
            {"_key": shortened_key, "_lost": concat_ws(" ", "_lost", delete_pos)}
        )
    return df.drop("_at")


def _with_segment_keys(
    df: DataFrame, term: Column, max_edits: int, slack: int
) -> DataFrame:
    """Generate segment join keys.

    If an input term is split into ``max_edits + 1`` segments, at least one is unedited and shifted by at most ``slack``.
    """
    for name, low, high in (
        ("_growth", -slack, slack),
        ("_shift", -slack, slack),
        ("_piece", 0, max_edits),
    ):
        df = df.withColumn(name, explode(sequence(lit(low), lit(high))))
    input_length = length(term) + col("_growth")
    segment_length = floor(input_length / (max_edits + 1)).cast("int")
    segment = term.substr(
        col("_piece") * segment_length + col("_shift") + 1, segment_length
    )
    keyed_df = df.withColumns(
        {"_key": concat_ws(" ", input_length, "_piece", segment), "_lost": term}
    )
    return keyed_df.drop("_growth", "_shift", "_piece")
