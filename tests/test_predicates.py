"""Tests for query predicate matching."""

from datetime import UTC, date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql.functions import length

from facetframe import (
    EMPTY,
    EVERYTHING,
    Collection,
    InvalidQuery,
    UnknownField,
    all_of,
    any_of,
    default_field,
    field,
    negate,
    sql,
)

SCHEMA = "id int, text string, kind string, n int, x double, tags array<string>, at struct<site: string>"
DOCS = [
    (1, "Link-Down again", "a b", 1, 0.5, ["red", None], ("Oslo",)),
    (2, "down link", "a*", 2, float("nan"), ["Red", "blue"], (None,)),
    (3, "--", "ab", 3, float("inf"), [], None),
    (4, "uplink downgrade", "", 0, None, [None], ("",)),
    (5, None, None, None, None, None, None),
]


@pytest.fixture(scope="module")
def docs(spark):
    return Collection(
        spark.createDataFrame(DOCS, SCHEMA),
        text_fields=["text"],
        default_fields=["text", "tags", "n"],
    )


def ids(collection, query):
    return {row["id"] for row in collection.where(query).docs.collect()}


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (field("kind").matches("a b"), {1}),
        (field("kind").matches("a*"), {1, 2, 3}),
        (field("kind").matches("a*", literal=True), {2}),
        (field("kind").matches("a *"), set()),
        (field("kind").matches("?b"), {3}),
        (field("kind").matches("*"), {1, 2, 3, 4}),
        (field("kind").any_of(["ab", *map(str, range(2000))]), {3}),
        (field("n").matches("2"), {2}),
        (field("n").any_of([1, 3, 1]), {1, 3}),
        (field("n").between("*", 1), {1, 4}),
        (field("x").at_least(0), {1, 3}),
        (field("x").exists(), {1, 2, 3}),
        (field("text").matches("LINK down"), {1}),
        (field("text").matches("--"), set()),
        (field("text").matches("DOWN*"), {1, 2, 4}),
        (field("text").matches("link-d*"), set()),
        (field("text").between("T", "V"), {4}),
        (field("text").exists(), {1, 2, 4}),
        (
            field("text").any_of(
                ["q", "r", "s", "t", "--", "AGAIN", "down link", "upl*"]
            ),
            {1, 2, 4},
        ),
        (field("tags").matches("red"), {1}),
        (field("tags").any_of(["blue", "r?d"]), {1, 2}),
        (field("tags").between("S", "c"), {2}),
        (field("tags").exists(), {1, 2}),
        (field("at.site").is_missing(), {2, 3, 5}),
        (default_field().matches("blue"), {2}),
        (default_field().matches(3), {3}),
        (default_field().any_of(["blue", "3"]), {2, 3}),
        (default_field().matches("*"), {1, 2, 3, 4, 5}),
        (default_field().exists(), {1, 2, 3, 4}),
        (
            default_field().matches("link")
            & ~(field("n").matches(1) | field("kind").matches("x")),
            {2},
        ),
        (field("n").none_of([1, 2]) & field("tags").none_of(["red"]), {3, 4, 5}),
        (
            field("n").matches(1)
            | field("x").differs_from(0.5) & field("tags").is_missing(),
            {1, 3, 4, 5},
        ),
        (sql("n % 2 = 1") & ~sql("x > 1"), {1}),
        (any_of(*(field("n").matches(n) for n in range(3, 400))), {3}),
    ],
)
def test_query_and_negation_are_complementary(docs, query, expected):
    assert ids(docs, query) == expected
    assert ids(docs, ~query) == {1, 2, 3, 4, 5} - expected


@pytest.mark.parametrize(
    "nothing",
    [
        None,
        sql(" "),
        field("n").any_of([]),
        field("n").none_of([]),
        all_of(),
        any_of(None, all_of()),
        negate(any_of()),
    ],
)
def test_empty_clauses_are_ignored(nothing):
    predicate = field("n").matches(1)
    assert (
        all_of(predicate, nothing)
        == any_of(nothing, predicate)
        == all_of(predicate, negate(nothing))
        == predicate
    )
    assert negate(nothing) == EMPTY


def test_sql_predicate_accepts_boolean_column(docs):
    assert ids(docs, ~sql(length("kind") > 0)) == {4, 5}


def test_match_all_query_differs_from_empty_query(docs):
    assert (
        ids(docs, EMPTY)
        == ids(docs, ~EMPTY)
        == ids(docs, field("n").matches(1) | EVERYTHING)
        == {1, 2, 3, 4, 5}
    )
    assert ids(docs, ~EVERYTHING) == set()


def test_literals_are_cast_to_field_type(spark):
    row_sql = """
        SELECT 1 AS id, TIMESTAMP '2024-03-10 02:30:00Z' AS zoned, TIMESTAMP_NTZ '2024-03-10 02:30:00' AS plain,
               DATE '2024-03-10' AS day, 1.50 AS price, true AS flag, '12' AS code
    """
    naive = datetime(2024, 3, 10, 2, 30)
    aware = naive.replace(tzinfo=UTC).astimezone(timezone(timedelta(hours=9)))
    clauses = [
        field(name).matches(time)
        for name in ("zoned", "plain")
        for time in (naive, aware, f"{naive}Z")
    ]
    clauses += [
        field("day").between(date(2024, 3, 10), "2024-03-10"),
        field("plain").at_least(date(2024, 3, 10)),
    ]
    clauses += [
        field("price").between("1.5", Decimal("1.5")),
        field("flag").matches("true"),
        field("code").matches(12),
    ]
    assert ids(Collection(spark.sql(row_sql)), all_of(*clauses)) == {1}


def test_phrase_does_not_match_across_array_elements(spark):
    notes_df = spark.createDataFrame(
        [(1, ["link", "down"]), (2, [None, "a link down"])],
        "id int, notes array<string>",
    )
    assert ids(
        Collection(notes_df, text_fields=["notes"]), field("notes").matches("link down")
    ) == {2}


@pytest.mark.parametrize("name", ["colour", "Kind", "at.rack", "n.x"])
def test_rejects_unknown_field(docs, name):
    with pytest.raises(UnknownField):
        docs.where(field(name).exists())


def test_rejects_invalid_query_values(docs):
    for build_query in (
        lambda: field("n").matches("high"),
        lambda: field("n").matches("1*"),
        lambda: field("n").matches(None),
        lambda: field("kind").any_of("ab"),
    ):
        with pytest.raises(InvalidQuery):
            docs.where(build_query())
    with pytest.raises(InvalidQuery, match="no default fields"):
        Collection(docs.docs).where(default_field().matches("a"))


def test_as_map_serializes_non_null_fields(docs):
    maps_by_id = dict(docs.docs.select("id", docs.as_map()).collect())
    assert maps_by_id[5] == {"id": "5"}
    assert (maps_by_id[1]["tags"], maps_by_id[1]["at"]) == (
        '["red",null]',
        '{"site":"Oslo"}',
    )
