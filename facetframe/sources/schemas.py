"""Schema evolution and lossless casting of incoming rows to a table's schema.

Fields are matched by name at every nesting level, and new fields are added to the schema. A value of a different type
is cast only if a round-trip cast returns the same value; otherwise the job fails.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat,
    lit,
    raise_error,
    struct,
    transform,
    transform_keys,
    transform_values,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    DataType,
    MapType,
    NullType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from facetframe.collection import quoted
from facetframe.errors import InvalidRequest
from facetframe.functions.values import as_utc


def merge_schemas(existing: DataType, new: DataType, name: str = "") -> DataType:
    """Return the ``existing`` type, recursively extended with the fields found only in ``new``."""
    if isinstance(existing, StructType) and isinstance(new, StructType):
        types = {field.name: field.dataType for field in existing}
        for field in new:
            types[field.name] = merge_schemas(
                types.get(field.name, NullType()), field.dataType, field.name
            )
        if len(set(map(str.lower, types))) < len(types):
            raise InvalidRequest(
                f"some of the fields {sorted(types)} differ only in case"
            )
        return StructType([StructField(*entry) for entry in types.items()])
    if isinstance(existing, ArrayType) and isinstance(new, ArrayType):
        return ArrayType(merge_schemas(existing.elementType, new.elementType, name))
    if isinstance(existing, MapType) and isinstance(new, MapType):
        return MapType(
            merge_schemas(existing.keyType, new.keyType, name),
            merge_schemas(existing.valueType, new.valueType, name),
        )
    if isinstance(existing, NullType):
        return new
    if isinstance(new, NullType) or (
        isinstance(existing, AtomicType) and isinstance(new, AtomicType)
    ):
        return existing
    raise InvalidRequest(
        f"field {name} holds {existing.simpleString()} and cannot take {new.simpleString()}"
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Project and cast ``df`` to ``schema``, which must already be merged with its own via :func:`merge_schemas`."""
    source_fields = {
        field.name: (quoted(field.name), field.dataType) for field in df.schema
    }
    return df.select(*_fields(source_fields, schema))


def _fields(
    source_fields: dict[str, tuple[Column, DataType]], target: StructType
) -> list[Column]:
    null_field = (lit(None), NullType())
    return [
        _cast_losslessly(
            *source_fields.get(field.name, null_field), field.dataType, field.name
        ).alias(field.name)
        for field in target
    ]


def _cast_losslessly(
    value: Column, source: DataType, target: DataType, name: str
) -> Column:
    if source.simpleString() == target.simpleString():
        return value
    if isinstance(source, NullType):
        return value.cast(target)
    if isinstance(source, StructType):
        source_fields = {
            field.name: (value[field.name], field.dataType) for field in source
        }
        return when(value.isNotNull(), struct(*_fields(source_fields, target)))
    if isinstance(source, ArrayType):
        return transform(
            value,
            lambda element: _cast_losslessly(
                element, source.elementType, target.elementType, name
            ),
        )
    if isinstance(source, MapType):
        with_cast_keys = transform_keys(
            value,
            lambda k, _: _cast_losslessly(k, source.keyType, target.keyType, name),
        )
        return transform_values(
            with_cast_keys,
            lambda _, v: _cast_losslessly(v, source.valueType, target.valueType, name),
        )
    if (source, target) == (TimestampType(), TimestampNTZType()):
        return as_utc(value, source)
    if (source, target) == (TimestampNTZType(), TimestampType()):
        return concat(value.cast("string"), lit("Z")).cast(target)
    converted = value.try_cast(target)
    error_message = concat(
        lit(f"the {target.simpleString()} field {name} cannot hold "),
        value.cast("string"),
    )
    return when(converted.try_cast(source).eqNullSafe(value), converted).otherwise(
        raise_error(error_message)
    )
