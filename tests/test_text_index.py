"""Test that the text index returns the same hits, scores and order as a full scan while reading far less data."""

from collections import defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    lit,
    repeat,
    sequence,
    spark_partition_id,
    transform,
)

from facetframe import (
    Collection,
    CollectionNotFound,
    FacetOptions,
    Grouping,
    InvalidRequest,
    SearchRequest,
    StoredTable,
    Update,
    default_field,
    desc,
    field,
    search,
    sql,
)
from facetframe.index.maintenance import (
    build_index,
    merge_recent_postings,
    open_index,
    update_index,
)
from facetframe.index.matching import QueryTerms
from facetframe.index.postings import build_postings, expand_wildcard
from facetframe.index.reader import TRIGRAMS, VOCABULARY
from facetframe.index.searching import search_index
from facetframe.jobs.stored_search import search_stored
from facetframe.jobs.updates import commit_update
from facetframe.queries.tables import get_or_init_messages_table
from facetframe.sources.store import FILE
from tests.brute_force import tokens
from tests.compare import assert_rows_equal, get_physical_plan, measure_shuffle_rows
from tests.faults import stopped_at_commit, unreadable

DOCS_SCHEMA = "id bigint, doc_version bigint, body string"
LOG_SCHEMA = "seq bigint, op string, id bigint, body string"
RANKED_REQUEST = SearchRequest(fields=["id", "score"], rows=None)


def indexed_messages(spark, data_dir) -> StoredTable:
    store = get_or_init_messages_table(spark, data_dir, None)
    build_index(store)
    return store


@pytest.fixture(scope="module")
def odd(spark, odd_dir) -> StoredTable:
    return indexed_messages(spark, odd_dir)


@pytest.fixture(scope="module")
def sample(spark, sample_dir) -> StoredTable:
    return indexed_messages(spark, sample_dir)


@pytest.fixture
def small(spark, store) -> StoredTable:
    body = concat_ws(
        " ", repeat(lit("fan "), col("id") % 3), concat(lit("w"), "id", lit("x"))
    )
    docs = spark.range(0, 400, 1, 4).select(
        "id", lit(1).cast("bigint").alias("doc_version"), body.alias("body")
    )
    store.create(Collection(docs, text_fields=["body"], default_fields=["body"]))
    return store


def assert_same_page(index, collection, request):
    assert_rows_equal(
        search_index(index, request).page, search(collection, request).page.collect()
    )


def test_deeply_nested_query_matches_full_scan(odd, no_broadcasts):
    query = field("body").matches("fan")
    for term in ["link", "retry", "power"] * 4:
        query = (query | field("body").matches(term)) & field("title").differs_from(
            term
        )
    assert query.is_deep
    assert_same_page(
        open_index(odd), odd.open(), RANKED_REQUEST.change(query=query, rows=3)
    )


@pytest.mark.parametrize(
    "options",
    [
        {
            "facets": ["tags"],
            "stats": ["severity"],
            "fields": ["id", "device", "score"],
            "rows": 4,
        },
        {
            "facets": ["device"],
            "facet_options": FacetOptions(min_count=0),
            "sort": [desc("severity")],
        },
        {
            "grouping": Grouping("device", count=True),
            "filters": [sql("severity > 1"), ~default_field().matches("en")],
        },
    ],
)
def test_indexed_search_matches_full_scan_without_reading_text(odd, options):
    query = default_field().any_of(["fan", "link down"])
    request = RANKED_REQUEST.change(
        query=query, filters=[field("severity").at_least(2)]
    ).change(**options)
    indexed = search_stored(odd, request)
    scanned = search(odd.open(), request)
    assert "body:string" not in get_physical_plan(indexed.hits.docs)
    for attr in ("page", "info", "facets", "stats"):
        if getattr(scanned, attr) is not None:
            assert_rows_equal(getattr(indexed, attr), getattr(scanned, attr).collect())


def test_rare_term_reads_one_file_and_skips_positions(sample):
    index = open_index(sample)
    request = RANKED_REQUEST.change(query=field("body").matches("humidity"))
    hits = search_index(index, request).hits.docs
    assert len(hits.inputFiles()) == 1 < len(index.postings().inputFiles())
    assert "EqualTo(term,humidity)" in get_physical_plan(
        hits
    ) and "positions" not in get_physical_plan(hits)


def test_frequent_term_is_split_across_files(spark, store):
    store.create(
        Collection(
            spark.range(4_000).withColumn("body", lit("same same")),
            text_fields=["body"],
        )
    )
    assert (
        len(build_index(store).postings(QueryTerms({("body", "same")})).inputFiles())
        >= 2
    )


def test_build_shuffles_posting_lists_once_without_data_loss(spark, store, monkeypatch):
    bodies = {
        key: f"Fan réseau 障害 fan w{key % 7} \U00020000" for key in range(2_000)
    } | {-1: None, -2: " -- "}
    store.create(
        Collection(
            spark.createDataFrame(bodies.items(), "id int, body string"),
            text_fields=["body"],
        )
    )
    stage = StoredTable.stage
    staged_dfs = []
    expected = defaultdict(list)
    monkeypatch.setattr(
        StoredTable,
        "stage",
        lambda table, df, base: staged_dfs.append(df) or stage(table, df, base),
    )
    for key, body in bodies.items():
        for position, term in enumerate(tokens(body), 1):
            expected[term, key].append(position)

    postings = (
        build_index(store)
        .listing()
        .select("term", "id", "positions", "frequency", "field_length")
    )

    assert_rows_equal(
        postings,
        [
            (*posting_key, positions, len(positions), 6)
            for posting_key, positions in expected.items()
        ],
    )
    (shuffle_row_count,) = measure_shuffle_rows(staged_dfs[0])
    assert shuffle_row_count < len(
        expected
    ) / 50 and "rangepartitioning" not in get_physical_plan(staged_dfs[0])


def test_build_and_merge_bound_postings_per_file(spark, store, monkeypatch):
    monkeypatch.setattr("facetframe.index.maintenance.FILE_POSTINGS", 2_000)
    long_text = " ".join(f"z{number}" for number in range(10_000))
    rows = [
        (key, 1, long_text if key < 2 else "always the same words")
        for key in range(4_000)
    ]
    store.create(
        Collection(spark.createDataFrame(rows, DOCS_SCHEMA), text_fields=["body"])
    )
    initial_index = build_index(store)
    commit_update(
        store,
        Update(spark.createDataFrame([(7, 2, "four quite other words")], DOCS_SCHEMA)),
    )
    merged_index = merge_recent_postings(update_index(store).table)

    for index in (initial_index, merged_index):
        sizes = [
            size
            for _, size in index.table.read(index.main, located=True)
            .groupBy(FILE)
            .count()
            .collect()
        ]
        assert sum(sizes) == 2 * 10_001 + 3_998 * 5 and max(sizes) < 3_500


@pytest.mark.parametrize(
    "body", ["always the same words", "a b c d e f g h i j k l m n o p", "again " * 20]
)
def test_tokenization_splits_large_file_into_bounded_partitions(
    spark, store, monkeypatch, body
):
    monkeypatch.setattr("facetframe.index.maintenance.FILE_POSTINGS", 1_000)
    docs = spark.range(0, 2_000, 1, 1).withColumn("body", lit(body))
    store.create(Collection(docs, text_fields=["body"]))
    map_in_arrow = type(docs).mapInArrow
    input_dfs = []
    monkeypatch.setattr(
        type(docs),
        "mapInArrow",
        lambda df, *args: input_dfs.append(df) or map_in_arrow(df, *args),
    )

    postings = build_index(store).listing().select("term", "id", "frequency")

    terms = tokens(body)
    assert_rows_equal(
        postings,
        [(term, key, terms.count(term)) for term in set(terms) for key in range(2_000)],
    )
    sizes = [
        size
        for _, size in input_dfs[-1].groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 2_000 and max(sizes) * len(terms) < 5_000


def test_pruning_bounds_postings_per_task(small, no_broadcasts):
    request = RANKED_REQUEST.change(
        query=default_field().any_of(["fan", "w7x", "w9x"]), rows=20
    )
    sizes = (
        search_index(build_index(small), request)
        .contenders.table.rdd.glom()
        .map(len)
        .collect()
    )
    assert sum(sizes) == 2 + 400 // 3 and max(sizes) < 20


@pytest.mark.parametrize(
    ("rows", "start", "weights"),
    [(100, None, None), (5, 10, {"title": 3, "body": 0.5})],
)
def test_pruning_scores_fewer_documents_for_the_same_page(sample, rows, start, weights):
    query = default_field().any_of(
        ["overheat", "battery", "power supply", "link", "the"]
    )
    request = RANKED_REQUEST.change(
        query=query, rows=rows, start=start, field_weights=weights
    )
    pruned = search_index(open_index(sample), request)
    scanned = search(sample.open(), request)

    assert_rows_equal(pruned.page, scanned.page.collect())
    assert_rows_equal(pruned.info, scanned.info.collect())
    assert pruned.contenders.row_count < pruned.info.first().num_found / 3
    assert (
        max(measure_shuffle_rows(pruned.page))
        < max(measure_shuffle_rows(pruned.hits.docs)) / 2
    )


def test_pruning_keeps_all_ties_at_score_cutoff(small):
    index = build_index(small)
    query = default_field().any_of(["fan", "w7x", "w9x"])
    for weight in (1, -1):
        assert_same_page(
            index,
            small.open(),
            RANKED_REQUEST.change(query=query, field_weights={"body": weight}, rows=20),
        )
    assert (
        search_index(
            index, RANKED_REQUEST.change(query=query, rows=2)
        ).contenders.row_count
        == 2
    )
    assert (
        search_index(
            index, RANKED_REQUEST.change(query=query, rows=20)
        ).contenders.row_count
        == 2 + 400 // 3
    )


def test_leading_wildcard_expands_via_trigrams_without_term_limit(small):
    index = build_index(small)
    trigrams, vocabulary = (
        index.table.beside(name).read() for name in (TRIGRAMS, VOCABULARY)
    )
    with unreadable(vocabulary.inputFiles()):
        assert_rows_equal(
            expand_wildcard("*17x", trigrams, vocabulary),
            [("w17x",), ("w117x",), ("w217x",), ("w317x",)],
        )
    hits = search_index(
        index, RANKED_REQUEST.change(query=field("body").matches("*399?"))
    ).hits.docs
    assert len(hits.inputFiles()) == 1 and "EqualTo(term,w399x)" in get_physical_plan(
        hits
    )
    assert (
        search_index(
            index, RANKED_REQUEST.change(query=field("body").matches("*x"))
        ).hits.docs.count()
        == 400
    )


def test_phrase_does_not_match_across_array_elements(spark, store):
    rows = [(1, ["red fan", None, "belt"]), (2, ["a fan belt"]), (3, []), (4, None)]
    store.create(
        Collection(
            spark.createDataFrame(rows, "id int, notes array<string>"),
            text_fields=["notes"],
        )
    )
    query = field("notes").matches("fan belt") | field("notes").is_missing()
    assert_same_page(
        build_index(store), store.open(), RANKED_REQUEST.change(query=query)
    )


def test_long_text_is_indexed_without_truncation(spark):
    body = array_join(
        transform(
            sequence(lit(0), lit(299_999)), lambda number: F.hex(number % 100_000)
        ),
        " ",
    )
    postings = build_postings(
        Collection(spark.range(1).withColumn("body", body), text_fields=["body"]),
        lit(1),
    )
    assert postings.count() == 100_001
    assert_rows_equal(
        postings.where("term = 'a'").select("positions", "field_length"),
        [([11, 100_011, 200_011], 300_000)],
    )


def test_interrupted_build_is_not_published_and_non_unique_keys_are_rejected(small):
    with stopped_at_commit(3):
        build_index(small)
    with pytest.raises(CollectionNotFound):
        open_index(small)
    assert update_index(small).listing().count() == 400 + 2 * 400 // 3
    small.create(replace(small.open(), unique_key=False))
    with pytest.raises(InvalidRequest, match="one document per key"):
        update_index(small)
