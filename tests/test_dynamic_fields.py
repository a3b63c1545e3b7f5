"""Tests for typed JSON field reads and field map parsing. The malformed payloads are synthetic."""

import pytest
from pyspark.errors import SparkRuntimeException
from facetframe.functions.dynamic import JsonObjects
from facetframe.sources.field_maps import FieldSpec, parse_field_maps
from tests.compare import assert_rows_equal

KINDS = ("integer", "real", "string", "boolean")
SCHEMA = [
    FieldSpec("id", "key", "bad_id", required=True),
    FieldSpec("n", "int", "bad_n"),
]
PAYLOADS = [
    (1, '{"id": "a", "n": "1"}'),
    (2, '{"id": "a"}'),
    (2, '{"id": "a"}'),
    (3, '{"id": "a", "n": 1.0}'),
    (4, "{"),
]


def make_json_objects(spark, texts):
    return JsonObjects(
        spark.createDataFrame([(text,) for text in texts], "extra string"),
        "extra",
        ["a"],
    )


def test_read_returns_null_unless_type_matches(spark):
    cases = {
        "3": ("integer", 3),
        "-9223372036854775808": ("integer", -(2**63)),
        "9223372036854775808": (None, None),
        "1" + "0" * 50: (None, None),
        "3.0": ("real", 3.0),
        "3E0": ("real", 3.0),
        "10000000000000000000.0": ("real", 1e19),
        "0.1234567890123456789": ("real", 0.1234567890123456789),
        '"3"': ("string", "3"),
        '"\\u00e9\\n"': ("string", "é\n"),
        "false": ("boolean", False),
        "[3]": (None, None),
        "null": (None, None),
    }
    parsed = make_json_objects(spark, [f'{{"a": {text}}}' for text in cases])
    expected = [
        (
            f'{{"a": {text}}}',
            *(value if kind == expected_kind else None for kind in KINDS),
        )
        for text, (expected_kind, value) in cases.items()
    ]
    assert_rows_equal(
        parsed.rows.select("extra", *(parsed.field("a").read(kind) for kind in KINDS)),
        expected,
    )


def test_read_preserves_signed_zero(spark):
    parsed = make_json_objects(spark, ['{"a": -0.0}', '{"a": 0.0}'])
    assert_rows_equal(
        parsed.rows.select(parsed.field("a").read("real").cast("string")),
        [("-0.0",), ("0.0",)],
    )


def test_reads_fields_only_from_valid_json_objects(spark):
    valid = {
        ' {"a": 1}\n': 1,
        '{"a": 0, "a": 1}': 1,
        '{"b": {"a": 2, "a": 3}, "A": 4}': None,
        "{}": None,
    }
    invalid = [None, "", "1", '"{}"', '[{"a": 1}]']
    invalid += ['{"a": 1', '{"a": 1}}', '{"a": 1,}', '{"a": 01}', '{"a": 1, "b": NaN}']
    invalid += [
        '{"a": 1} {"a": 1}',
        '{"a": 1}]}',
        '{"a": 1}],"x":[1',
        '{"a": 1, "b": "\t"}',
        '{"a": 1, "b": "\\x"}',
    ]
    parsed = make_json_objects(spark, [*valid, *invalid])
    assert_rows_equal(
        parsed.rows.select(
            "extra", parsed.is_object(), parsed.field("a").read("integer")
        ),
        [
            *((text, True, value) for text, value in valid.items()),
            *((text, False, None) for text in invalid),
        ],
    )


@pytest.mark.parametrize(
    ("text", "kind"),
    [('"3"', "string"), ("3.0", "real"), ("[3]", "array"), ("9" * 20, "big integer")],
)
def test_strict_read_error_reports_field_and_mismatched_types(spark, text, kind):
    parsed = make_json_objects(spark, ['{"a": 1}', '{"a": null}', f'{{"a": {text}}}'])
    with pytest.raises(
        SparkRuntimeException, match=f"Field a is of type {kind}, not integer"
    ):
        parsed.rows.select(parsed.field("a").read_strictly("integer")).collect()


def test_converts_bigint_double_boolean_and_string_array_fields(spark):
    schema = [
        FieldSpec(kind, kind) for kind in ("bigint", "double", "boolean", "strings")
    ]
    payload = '{"bigint": "-9000000000", "double": 2, "boolean": true, "strings": "a"}'
    df = spark.createDataFrame([(1, payload)], ["seq", "payload"])
    assert_rows_equal(
        parse_field_maps(df, schema),
        [(1, -9_000_000_000, 2.0, True, ["a"], None, None)],
    )


def test_nested_duplicate_keys_do_not_affect_parsing(spark):
    schema = [*SCHEMA, FieldSpec("title", "string"), FieldSpec("tags", "strings")]
    payloads = [
        '{"id":"a","title":{"x":1,"x":2}}',
        r'{"id":"x","title":{"y":{"x":1,"x":2},"title":"inner"},"tags":["\"{:}",{"x":1,"x":{}}],"n": 4,"id":"b"}',
        '{"id":"c","title":{"x":1,"x"}}',
    ]
    parsed_df = parse_field_maps(
        spark.createDataFrame(list(enumerate(payloads)), ["seq", "payload"]), schema
    )
    expected = [
        (0, "a", None, None, None, None),
        (1, "b", 4, None, ['"{:}'], None),
        (2, *[None] * 4, "malformed"),
    ]
    assert_rows_equal(parsed_df.drop("rejected_payload"), expected)


def test_value_exceeding_parser_limit_is_rejected_as_too_large(spark):
    df = spark.range(1).selectExpr(
        "id AS seq",
        """concat('{"id": "', repeat('x', 21000000 + id), '"}') AS payload""",
    )
    assert parse_field_maps(df, SCHEMA).select("reason").first()[0] == "too_large"


def test_map_column_is_parsed_like_json(spark):
    df = spark.sql("SELECT 1 AS seq, map('id', 'a', 'n', '7', 'other', 'x') AS payload")
    assert_rows_equal(parse_field_maps(df, SCHEMA), [(1, "a", 7, None, None)])
