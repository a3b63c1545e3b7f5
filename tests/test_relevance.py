"""Tests for batch free-text search, spelling suggestions, highlighting and learned field weights."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from facetframe import (
    Collection,
    SearchRequest,
    StoredTable,
    Update,
    default_field,
    field,
    search,
)
from facetframe.jobs.field_weights import (
    MATCH_COUNTS_COLUMN,
    FieldWeights,
    fit_field_weights,
    with_match_counts,
)
from facetframe.jobs.stored_search import search_stored
from facetframe.jobs.updates import commit_update
from facetframe.jobs.word_statistics import get_word_statistics
from facetframe.operators import batch_search
from facetframe.operators.joins import LookupTable
from facetframe.operators.terms import highlight, suggest_spellings
from facetframe.queries import relevance
from facetframe.queries.tables import messages, table
from tests.brute_force import TEXT_FIELDS, edit_distance, tokens
from tests.compare import assert_matches_sql, assert_rows_equal, read_records


def reference_suggestions(bodies, queries):
    doc_freqs = Counter(word for body in bodies for word in set(tokens(body)))
    rows = []
    for unknown in {word for text in queries for word in tokens(text)} - set(doc_freqs):
        letters = set(unknown)
        candidates = [
            w
            for w in doc_freqs
            if abs(len(w) - len(unknown)) <= 2 and len(letters - set(w)) <= 2
        ]
        nearest = sorted(
            (edit_distance(unknown, word), -doc_freqs[word], word)
            for word in candidates
        )[:5]
        rows += [
            (unknown, pos, word, dist, -neg_freq)
            for pos, (dist, neg_freq, word) in enumerate(nearest, 1)
            if dist <= 2
        ]
    return rows


def test_spelling_suggestions(spark, data_dir):
    bodies = [doc["body"] for doc in read_records(data_dir, "messages")]
    queries = [query["query_text"] for query in read_records(data_dir, "typed_queries")]
    assert_rows_equal(
        relevance.spellcheck_queries(spark, data_dir),
        reference_suggestions(bodies, queries),
    )


def test_spellcheck_finds_edits_at_any_position_in_long_words(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("ab𠀋", k=rng.randint(1, 24))) for _ in range(150)]
    queries = []
    for word in words:
        for _ in range(rng.randint(1, 3)):
            pos = rng.randint(0, len(word))
            word = (
                word[:pos]
                + rng.choice(["", "a", "c"])
                + word[pos + rng.randint(0, 1) :]
            )
        queries.append(word)
    docs = Collection(
        spark.createDataFrame(list(enumerate(words)), "id int, body string"),
        text_fields=["body"],
    )
    suggestions_df = suggest_spellings(
        docs, "body", spark.createDataFrame([(word,) for word in queries])
    )
    assert_rows_equal(suggestions_df, reference_suggestions(words, queries))


def test_spellcheck_avoids_cartesian_product_for_short_words(spark, monkeypatch):
    bigrams = [chr(0x4E00 + n // 24) + chr(0x4E00 + n % 24) for n in range(24 * 24)]
    words = [*bigrams[::2], *bigrams[::10], "一"]
    queries = bigrams[1::2]
    original_join, joined_dfs = LookupTable.join, []
    monkeypatch.setattr(
        LookupTable,
        "join",
        lambda *args: joined_dfs.append(original_join(*args)) or joined_dfs[-1],
    )
    docs = Collection(
        spark.createDataFrame(list(enumerate(words)), "id int, body string"),
        text_fields=["body"],
    )
    suggestions_df = suggest_spellings(
        docs, "body", spark.createDataFrame([(word,) for word in queries])
    )
    assert_rows_equal(suggestions_df, reference_suggestions(words, queries))
    assert joined_dfs[-1].count() <= 30 * len(queries)


def test_word_statistics_are_cached_and_refreshed_after_commit(spark, store):
    store.create(
        Collection(spark.sql("SELECT 1 AS id, 'red fan' AS body"), text_fields=["body"])
    )
    assert (
        get_word_statistics(store).inputFiles()
        == get_word_statistics(store).inputFiles()
    )
    commit_update(store, Update(spark.sql("SELECT 2 AS id, 'a blue fan' AS body")))

    request = SearchRequest(
        field("body").any_of(["red", "fan"]), fields=["id", "score"]
    )
    expected = search(store.open(), request).page.collect()
    assert_rows_equal(search_stored(store, request).page, expected)
    query_df = spark.sql("SELECT 'fan unknown red' AS typed")
    top_df = batch_search.top_hits_per_query(
        store.open(), "body", query_df, "typed", statistics=get_word_statistics(store)
    )
    assert_rows_equal(top_df.drop("typed"), expected)


def test_batch_search_across_multiple_scans_and_arrow_batches(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(batch_search, "QUERY_WORDS_PER_SCAN", 3)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        result_df = relevance.batch_relevance_search(spark, odd_dir)
        assert_matches_sql(result_df, relevance.BATCH_RELEVANCE_SEARCH_SQL, odd_dir)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_score_ties_are_broken_by_key(spark):
    df = spark.range(30_000).select(
        (29_999 - col("id")).alias("id"), lit("same text").alias("body")
    )
    top_df = batch_search.top_hits_per_query(
        Collection(df), "body", spark.sql("SELECT 'text' AS typed"), "typed", 3
    )
    assert_rows_equal(top_df.select("pos", "id"), [(1, 0), (2, 1), (3, 2)])


def test_snippet_counts_code_points_and_preserves_case(spark):
    docs = Collection(
        spark.createDataFrame(
            [(1, "сбойx 🔥𠀋 СБОЙ!\n𠀋 сбой"), (2, "сбойx")], "id int, body string"
        )
    )
    snippets_df = highlight(docs, "body", "Сбой", context=3, marks=("[", "]")).select(
        "id", "match_count", "snippet"
    )
    assert_rows_equal(snippets_df, [(1, 2, "🔥𠀋 [СБОЙ]!\n𠀋")])


def test_match_counts(spark, odd_dir):
    docs = {doc["id"]: doc for doc in read_records(odd_dir, "messages")}
    pairs_df = table(spark, odd_dir, "judgments").join(
        table(spark, odd_dir, "typed_queries"), "query_id"
    )
    expected = [
        (
            pair["judgment_id"],
            [
                len({*tokens(pair["query_text"])} & {*tokens(docs[pair["id"]][n])})
                for n in TEXT_FIELDS
            ],
        )
        for pair in pairs_df.collect()
        if pair["id"] in docs
    ]
    counts_df = with_match_counts(
        pairs_df, "query_text", messages(spark, odd_dir), ["title", "body"]
    )
    assert_rows_equal(counts_df.select("judgment_id", MATCH_COUNTS_COLUMN), expected)


def test_learned_weights_meet_holdout_auc_threshold_and_apply_to_search(
    spark, sample_dir, tmp_path
):
    labels = {
        row["judgment_id"]: row["relevant"]
        for row in read_records(sample_dir, "judgments")
        if row["held_out"]
    }

    scored = relevance.learn_field_weights(spark, sample_dir, str(tmp_path)).collect()

    positives, negatives = (
        [row["score"] for row in scored if labels[row["judgment_id"]] is label]
        for label in (True, False)
    )
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    assert u_statistic / len(positives) / len(negatives) > 0.81
    weights = FieldWeights.load(StoredTable(spark, f"{tmp_path}/field_weights")).weights
    assert weights["title"] > weights["body"] > 0
    request = SearchRequest(
        default_field().matches("fan"), field_weights=weights, rows=1
    )
    assert "fan" in tokens(
        search(messages(spark, sample_dir), request).page.first()["title"]
    )


def test_holdout_labels_do_not_leak_into_scores(spark, odd_dir, monkeypatch):
    def read_with_flipped_holdout_labels(spark, data_dir, name):
        df = table(spark, data_dir, name)
        return (
            df.withColumn("relevant", col("relevant") != col("held_out"))
            if name == "judgments"
            else df
        )

    expected = relevance.learn_field_weights(spark, odd_dir).collect()
    monkeypatch.setattr(relevance, "table", read_with_flipped_holdout_labels)
    assert expected
    assert_rows_equal(relevance.learn_field_weights(spark, odd_dir), expected)


@pytest.mark.parametrize("rating", ["true", "CAST(NULL AS BOOLEAN)"])
def test_single_class_or_null_labels_give_default_weights(spark, rating):
    training_df = spark.sql(
        f"SELECT named_struct('title', 1) AS {MATCH_COUNTS_COLUMN}, {rating} AS relevant"
    )
    assert fit_field_weights(training_df, "relevant") == FieldWeights({"title": 1.0})
