"""Infer field names and types from schemaless documents and persist them as a schema for loading."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    count,
    desc,
    isnull,
    lit,
    posexplode_outer,
    row_number,
    schema_of_variant,
    when,
)

from facetframe.functions.dynamic import with_json_entries
from facetframe.operators.joins import LookupTable
from facetframe.scratch import checkpoint
from facetframe.sources.field_maps import FieldSpec
from facetframe.sources.store import Snapshot, StoredTable

# (Spark variant type prefix, reported value type, FieldSpec kind used for loading)
_TYPE_MAPPINGS = (
    ("STRING", "string", "string"),
    ("BOOLEAN", "boolean", "boolean"),
    ("BIGINT", "integer", "bigint"),
    ("DECIMAL", "number", "double"),
    ("DOUBLE", "number", "double"),
    ("ARRAY", "list", "list"),
    ("OBJECT", "object", "object"),
)


def infer_field_types(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Count top-level JSON fields by type in named single-column DataFrames, scanning each source once.

    Returns one row per ``source_name``, ``field_name`` and ``value_type``. ``doc_count`` is the number of objects with
    that field and type, and ``source_docs`` is the total number of objects in the source. ``chosen`` flags each field's
    most frequent non-``null`` type, breaking ties alphabetically. Values are not coerced: ``"3"`` is a ``string``, and
    ``3.0`` or an integer exceeding 64 bits is a ``number``. For duplicate keys the last value is used. Rows that are
    not JSON objects are ignored.
    """
    source_dfs = (
        df.toDF("text").select(lit(name).alias("source_name"), "text")
        for name, df in sources.items()
    )
    objects_df = with_json_entries(
        reduce(DataFrame.union, source_dfs), "text", "members"
    )
    # Append a null sentinel entry to each object so the same aggregation also counts the objects.
    exploded_df = objects_df.select(
        "source_name",
        posexplode_outer(array_append("members", None)).alias("at", "member"),
    )
    entries_df = exploded_df.dropna(subset="at").withColumn(
        "spark_type", schema_of_variant("member.value")
    )
    typed_df = entries_df.select(
        "source_name",
        col("member.key").alias("field_name"),
        _to_json_type(col("spark_type")),
    )
    counts_df = checkpoint(
        typed_df.groupBy(typed_df.columns).agg(count("*").alias("doc_count"))
    )

    totals_df = counts_df.where(isnull("field_name")).select(
        "source_name", col("doc_count").alias("source_docs")
    )
    is_null = col("value_type") == "null"
    rank_window = Window.partitionBy("source_name", "field_name").orderBy(
        is_null, desc("doc_count"), "value_type"
    )
    fields_df = LookupTable(totals_df, ["source_name"]).join(
        counts_df.dropna(subset="field_name")
    )
    return fields_df.withColumn(
        "chosen", (row_number().over(rank_window) == 1) & ~is_null
    )


def save_schemas(field_types_df: DataFrame, store: StoredTable) -> Snapshot:
    """Persist the result of :func:`infer_field_types` for use by :func:`load_schema`."""
    return store.replace(field_types_df)


def load_schema(
    store: StoredTable, source_name: str, min_share: float = 0.0
) -> list[FieldSpec]:
    """Return a source's schema: the fields whose inferred type occurs in at least ``min_share`` of its documents.

    Set ``min_share`` above 0 if documents use data values as field names, because every field becomes a column.
    """
    is_common = col("doc_count") >= min_share * col("source_docs")
    selected_df = store.read().where(
        (col("source_name") == source_name) & col("chosen") & is_common
    )
    kind_by_type = {value_type: kind for _, value_type, kind in _TYPE_MAPPINGS}
    return [
        FieldSpec(row.field_name, kind_by_type[row.value_type])
        for row in sorted(selected_df.collect())
    ]


def _to_json_type(spark_type: Column) -> Column:
    cases = (
        when(spark_type.startswith(prefix), value_type)
        for prefix, value_type, _ in _TYPE_MAPPINGS
    )
    return coalesce(*cases, lit("null")).alias("value_type")
