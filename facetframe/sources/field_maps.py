"""Parse untyped field maps (JSON text, maps or variants) into typed documents using a declared schema."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, nullif, to_json, when
from pyspark.sql.types import StringType

from facetframe.errors import InvalidRequest
from facetframe.functions.dynamic import DynamicField, JsonObjects
from facetframe.functions.values import parse_integer, parse_time

MALFORMED, TOO_LARGE = "malformed", "too_large"

_CONVERTERS_BY_KIND: dict[str, Callable[[DynamicField], Column]] = {
    "key": lambda value: nullif(value.read("string"), lit("")),
    "string": lambda value: value.read("string"),
    "strings": DynamicField.read_strings,
    "boolean": lambda value: value.read("boolean"),
    "int": lambda value: coalesce(
        value.read("integer"), parse_integer(value.read("string"))
    ).try_cast("int"),
    "bigint": lambda value: coalesce(
        value.read("integer"), parse_integer(value.read("string"))
    ),
    "double": lambda value: coalesce(
        value.read("real"), value.read("integer").cast("double")
    ),
    "time": lambda value: parse_time(value.read("string")),
    "list": lambda value: value.value.try_cast("array<string>"),
    "object": lambda value: when(value.kind() == "object", to_json(value.value)),
}


@dataclass(frozen=True)
class FieldSpec:
    """The type and validation rules of one schema field.

    Attributes:
        name: The top-level JSON field name (case-sensitive).
        kind: ``key`` (a non-empty string), ``string``, ``strings`` (a list or a single string), ``boolean``,
            ``int`` or ``bigint`` (also as a string of digits), ``double``, ``time`` (``2024-07-01T08:30:00Z``),
            ``list`` (elements cast to strings) or ``object`` (as JSON text).
        reject_as: The rejection reason for a document with an invalid value. If unset, invalid values become null.
        required: Whether a missing or null value is also rejected with that reason.
    """

    name: str
    kind: str
    reject_as: str | None = None
    required: bool = False

    def __post_init__(self) -> None:
        if self.kind not in _CONVERTERS_BY_KIND:
            raise InvalidRequest(
                f"field {self.name} has the unknown kind {self.kind!r}"
            )
        if self.required and not self.reject_as:
            raise InvalidRequest(
                f"the required field {self.name} needs a reason to reject documents with"
            )


def parse_field_maps(df: DataFrame, schema: Sequence[FieldSpec]) -> DataFrame:
    """Parse rows of ``seq`` and ``payload`` into ``seq``, the declared fields, ``reason`` and ``rejected_payload``.

    The last two are null for a valid document. Otherwise the reason is ``malformed`` if the payload is not a
    JSON object, ``too_large`` if a value exceeds Spark's size limit, or the ``reject_as`` of the first declared field
    that fails validation. Undeclared fields are ignored.
    """
    if not isinstance(df.schema["payload"].dataType, StringType):
        df = df.withColumn("payload", to_json("payload"))
    objects = JsonObjects(df, "payload", [spec.name for spec in schema])
    reason = when(objects.is_too_large(), TOO_LARGE).when(
        ~objects.is_object(), MALFORMED
    )
    columns = {}
    for spec in schema:
        raw = objects.field(spec.name)
        columns[spec.name] = _CONVERTERS_BY_KIND[spec.kind](raw)
        if spec.reject_as:
            is_null = col(spec.name).isNull()
            reason = reason.when(
                is_null if spec.required else is_null & raw.is_present(), spec.reject_as
            )
    parsed_df = objects.rows.withColumns(columns).withColumn("reason", reason)
    rejected_payload = when(col("reason").isNotNull(), col("payload")).alias(
        "rejected_payload"
    )
    return parsed_df.select("seq", *columns, "reason", rejected_payload)


def accepted(parsed_df: DataFrame) -> DataFrame:
    """Return the valid documents from :func:`parse_field_maps`, each with its ``seq``."""
    return parsed_df.where(col("reason").isNull()).drop("reason", "rejected_payload")


def rejected(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected documents from :func:`parse_field_maps` as ``seq, payload, reason``."""
    return parsed_df.dropna(subset="reason").select(
        "seq", col("rejected_payload").alias("payload"), "reason"
    )
