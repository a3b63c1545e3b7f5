"""Typed reads of dynamic fields, which are stored as JSON and whose type may vary between documents.

Reads never coerce types: ``"3"`` and ``3.0`` are not integers, and ``3`` is neither a string nor a real.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_position,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    get,
    get_json_object,
    is_variant_null,
    isnull,
    lit,
    lower,
    map_entries,
    raise_error,
    regexp_replace,
    reverse,
    schema_of_variant,
    size,
    struct,
    substring_index,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructField, StructType, VariantType

from facetframe.errors import InvalidRequest

_EXACT_TYPES = {"integer": "BIGINT", "string": "STRING", "boolean": "BOOLEAN"}
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_PARSED = "_dynamic"
_RETRIED = "_retried"
_MEMBERS = "_members"
_SENTINEL_KEY = "_facetframe_seal"


@dataclass(frozen=True, eq=False)
class DynamicField:
    """A top-level field of a JSON object. ``value`` is a variant, and ``source`` is the object's raw JSON."""

    name: str
    value: Column
    source: Column

    def is_present(self) -> Column:
        """Check whether the field exists and is not JSON null."""
        return self.value.isNotNull() & ~is_variant_null(self.value)

    def kind(self) -> Column:
        """Return the type: ``integer``, ``big integer``, ``real``, ``string``, ``boolean``, ``array`` or ``object``."""
        return (
            when(self._has_type("BIGINT"), "integer")
            .when(
                self._is_inexact_number(),
                when(self._real().isNull(), "big integer").otherwise("real"),
            )
            .otherwise(lower(substring_index(schema_of_variant(self.value), "<", 1)))
        )

    def read(self, kind: str) -> Column:
        """Return the value if its type is ``kind`` (``integer``, ``real``, ``string`` or ``boolean``), else null."""
        if kind == "real":
            return when(self._is_inexact_number(), self._real())
        if kind not in _EXACT_TYPES:
            raise InvalidRequest(f"cannot read a field as {kind!r}")
        return when(
            self._has_type(_EXACT_TYPES[kind]), self.value.try_cast(_EXACT_TYPES[kind])
        )

    def read_strictly(self, kind: str) -> Column:
        """Like :meth:`read`, but fail the job on a type mismatch."""
        error_message = concat(
            lit(f"Field {self.name} is of type "), self.kind(), lit(f", not {kind}")
        )
        return when(
            self.is_present(), coalesce(self.read(kind), raise_error(error_message))
        )

    def read_strings(self) -> Column:
        """Return an array's string elements in order, a scalar string as a one-element array, or else null."""
        elements = self.value.try_cast("array<variant>")
        strings = F.filter(
            elements, lambda element: schema_of_variant(element) == "STRING"
        )
        singleton = when(self._has_type("STRING"), array(self.value.cast("string")))
        return coalesce(strings.cast("array<string>"), singleton)

    def _has_type(self, type_name: str) -> Column:
        return schema_of_variant(self.value) == type_name

    def _is_inexact_number(self) -> Column:
        return schema_of_variant(self.value).rlike("^(DECIMAL|DOUBLE)")

    def _real(self) -> Column:
        """Read a double, checking the raw JSON where a variant is ambiguous: big integer vs. real, -0.0 vs. 0.0."""
        number = self.value.try_cast("double")
        raw_text = get_json_object(self.source, f"$['{self.name}']")
        is_unambiguous = (number != 0) & (F.abs(number) < 2.0**63)
        return when(is_unambiguous, number).when(
            raw_text.rlike("[^-0-9]"), coalesce(raw_text.try_cast("double"), number)
        )


class JsonObjects:
    """The named fields of a JSON column, parsed once per row. Select the field expressions from :attr:`rows`.

    Null, malformed and non-object JSON has no fields. Names are case-sensitive, and the last value wins
    for duplicate keys.
    """

    def __init__(self, rows: DataFrame, column: str, names: Sequence[str]):
        self._source = col(column)
        parsed_df = rows.withColumn(_PARSED, _parse_with_sentinels(self._source, names))
        parsed_df = parsed_df.withColumn(
            _PARSED, _extract_validated_object(col(_PARSED), self._source)
        )

        # A variant cannot hold an object with duplicate keys, so retry the few rows that failed to parse.
        retried_df = parsed_df.withColumn(
            _RETRIED, when(isnull(_PARSED), _parse_with_sentinels(self._source, ()))
        )
        retried_df = retried_df.withColumn(
            _RETRIED, _extract_validated_object(col(_RETRIED), self._source).isNotNull()
        )
        members_df = retried_df.withColumn(
            _MEMBERS, when(col(_RETRIED), _members(self._source))
        )
        members = col(_MEMBERS)
        distinct_names = list(dict.fromkeys(names))
        members_df = members_df.withColumn(
            _MEMBERS,
            when(members.isNotNull(), _select_members(members, distinct_names)),
        )
        fields = [
            members[index].alias(name) for index, name in enumerate(distinct_names)
        ]
        fallback_struct = when(
            members.isNotNull(),
            struct(*fields, lit(None).cast("long").alias(_SENTINEL_KEY)),
        )
        self.rows = members_df.withColumn(
            _PARSED, coalesce(_PARSED, fallback_struct)
        ).drop(_MEMBERS)

    def is_object(self) -> Column:
        return col(_PARSED).isNotNull()

    def is_too_large(self) -> Column:
        """Check whether the JSON is a valid object with a string or number that exceeds Spark's parser limits."""
        return col(_RETRIED) & ~self.is_object()

    def field(self, name: str) -> DynamicField:
        return DynamicField(name, col(_PARSED)[name], self._source)


def with_json_entries(rows: DataFrame, column: str, output_col: str) -> DataFrame:
    """Keep the ``rows`` whose ``column`` is a JSON object, and add its entries as the array ``output_col``.

    Each entry is a struct of ``key`` and a variant ``value``. The last value wins for duplicate keys.
    """
    json_text = col(column)
    parsed_df = rows.withColumn(_PARSED, _parse_with_sentinels(json_text, ()))
    is_object = _extract_validated_object(col(_PARSED), json_text).isNotNull()
    # Use explode because a filter would be pushed below the projection and parse each row several times.
    objects_df = parsed_df.withColumn(
        _PARSED, explode(when(is_object, array(lit(True))))
    )
    entries_df = objects_df.withColumn(
        output_col,
        map_entries(try_parse_json(json_text).try_cast("map<string, variant>")),
    )
    entries_df = entries_df.withColumn(
        _MEMBERS, when(isnull(output_col), _members(json_text))
    )
    members, keys = col(_MEMBERS), col("_keys")
    entries_df = entries_df.withColumn("_keys", _get_member_keys(members))

    def build_entry(key: Column) -> Column:
        return struct(
            key.alias("key"), _get_member_value(members, keys, key).alias("value")
        )

    fallback_entries = transform(array_distinct(array_compact(keys)), build_entry)
    return entries_df.withColumn(
        output_col, coalesce(output_col, fallback_entries)
    ).drop(_PARSED, _MEMBERS, "_keys")


def _parse_with_sentinels(json_text: Column, names: Sequence[str]) -> Column:
    """Parse ``json_text`` as the middle element of an array, between two sentinels that contain its hash.

    Spark stops after the first JSON value and would accept ``{"a": 1} junk``. Both sentinels end up adjacent
    to the object only if the whole input is exactly one valid value.
    """
    item_schema = StructType(
        [StructField(name, VariantType()) for name in dict.fromkeys(names)]
    ).add(_SENTINEL_KEY, "long")
    sentinel = concat(
        lit(f'{{"{_SENTINEL_KEY}":'), xxhash64(json_text).cast("string"), lit("}")
    )
    wrapped = concat(
        lit('{"items":['), sentinel, lit(","), json_text, lit(","), sentinel, lit("]}")
    )
    return from_json(
        wrapped,
        StructType().add("items", ArrayType(item_schema)).add("corrupt", "string"),
        _STRICT_JSON_OPTIONS,
    )


def _extract_validated_object(parsed: Column, json_text: Column) -> Column:
    items = parsed["items"]
    expected_hash = xxhash64(json_text)
    sentinels_match = (
        (size(items) == 3)
        & (get(items, 0)[_SENTINEL_KEY] == expected_hash)
        & (get(items, 2)[_SENTINEL_KEY] == expected_hash)
    )
    return when(parsed["corrupt"].isNull() & sentinels_match, get(items, 1))


def _members(json_text: Column) -> Column:
    """Flatten a valid JSON object into an array of alternating values and keys, last member first.

    Every object in the input is rewritten to hold its keys and values in a ``members`` array before parsing.
    """
    for delimiter, replacement in ((":", ","), ("}", "]}"), ("{", '{"members":[')):
        delimiter_pattern = (
            rf'\G((?:"(?:[^"\\]++|\\.)*+"|[^"{delimiter}]++)*+)[{delimiter}]'
        )
        json_text = regexp_replace(json_text, delimiter_pattern, f"$1{replacement}")
    return reverse(
        try_variant_get(try_parse_json(json_text), "$.members", "array<variant>")
    )


def _select_members(members: Column, names: Sequence[str]) -> Column:
    """Return the first value in ``members`` for each key in ``names``."""
    return transform(
        lit(list(names)),
        lambda name: _get_member_value(members, _get_member_keys(members), name),
    )


def _get_member_keys(members: Column) -> Column:
    return transform(
        members, lambda member, index: when(index % 2 == 1, member.cast("string"))
    )


def _get_member_value(members: Column, keys: Column, key: Column) -> Column:
    return get(members, (array_position(keys, key) - 2).cast("int"))
