"""Test schema inference for schemaless documents. All JSON payloads, including the malformed ones, are synthetic."""

from facetframe.jobs.schema_discovery import (
    infer_field_types,
    load_schema,
    save_schemas,
)
from facetframe.sources.field_maps import accepted, parse_field_maps
from tests.compare import assert_rows_equal


def texts(spark, *payloads):
    return spark.createDataFrame([(payload,) for payload in payloads], "payload string")


def test_infers_types_from_json_literals(spark):
    numbers = [
        "3",
        "-0",
        "9223372036854775807",
        "9223372036854775808",
        "3.0",
        "3e0",
        "1e999",
        '"3"',
    ]
    sources = {
        "numbers": texts(spark, *(f'{{"n": {number}}}' for number in numbers)),
        "names": texts(
            spark,
            r'{"a": 1, "a": [], "A": null, "": {"x": 1, "x": 2}}',
            '{"a": true}',
            "{}",
        ),
        "no objects": texts(
            spark,
            None,
            "",
            "[]",
            "null",
            '{"a": 1} x',
            "{'a': 1}",
            '{"a": NaN}',
            '{"a": 01}',
        ),
    }
    expected = [
        ("numbers", "n", "integer", 3, 8, False),
        ("numbers", "n", "number", 4, 8, True),
        ("numbers", "n", "string", 1, 8, False),
        ("names", "a", "boolean", 1, 3, True),
        ("names", "a", "list", 1, 3, False),
        ("names", "A", "null", 1, 3, False),
        ("names", "", "object", 1, 3, True),
    ]
    assert_rows_equal(infer_field_types(sources), expected)


def test_parses_documents_with_saved_schema(spark, store):
    docs = texts(
        spark,
        '{"n": 1, "tags": ["a", 2], "at": {"x": 1.5}}',
        '{"n": 2, "on": true}',
        '{"n": "many"}',
    )
    save_schemas(infer_field_types({"docs": docs}), store)

    parsed = accepted(
        parse_field_maps(
            docs.selectExpr("0 AS seq", "payload"), load_schema(store, "docs")
        )
    ).drop("seq")

    assert parsed.dtypes == [
        ("at", "string"),
        ("n", "bigint"),
        ("on", "boolean"),
        ("tags", "array<string>"),
    ]
    assert_rows_equal(
        parsed,
        [
            ('{"x":1.5}', 1, None, ["a", "2"]),
            (None, 2, True, None),
            (None, None, None, None),
        ],
    )
    assert [
        field_spec.name for field_spec in load_schema(store, "docs", min_share=0.5)
    ] == ["n"]
