"""Iterative searches: facet drill-down and link traversal between documents."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    asc,
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    lit,
    when,
)

from facetframe.collection import Collection, quoted
from facetframe.operators.facets import explode_facet_values
from facetframe.operators.joins import LookupTable
from facetframe.operators.ranking import top_n_per_group
from facetframe.plans.predicates import Query
from facetframe.scratch import checkpoint


def drill_down(
    hits: Collection, within: str, fields: Sequence[str], page_size: int = 10
) -> DataFrame:
    """Iteratively filter the hits for each value of ``within`` by their most frequent facet value.

    Each field is used at most once, and ties are broken by field name and then value, ascending. A ``scope`` (one
    value of ``within``) stops once its hits fit on a page or no unused field has a value. Returns ``scope,
    step, field_name, facet_value, doc_count``. All scopes are processed together, with one aggregation per step.
    """
    names = list(dict.fromkeys(fields))
    values = [hits.field(name).facet_values().alias(name) for name in names]
    remaining = hits.docs.select(
        hits.field(within).column.alias("_scope"), *values
    ).where(isnotnull("_scope"))
    large_scopes = remaining.groupBy("_scope").count().where(col("count") > page_size)
    order = [desc("doc_count"), asc("field_name"), asc("facet_value")]
    is_selected = {name: col("field_name") == name for name in names}
    has_selected_value = array_contains(
        coalesce(*(when(is_selected[n], quoted(n)) for n in names)), col("facet_value")
    )
    unused_fields = [
        when(~is_selected[name], quoted(name)).alias(name) for name in names
    ]

    steps = []
    for step in range(1, len(names) + 1):
        grouped = explode_facet_values(Collection(remaining), names, "_scope").groupBy(
            "_scope", "field_name", "facet_value"
        )
        top_values = top_n_per_group(
            grouped.agg(count("*").alias("doc_count")), ["_scope"], order, 1
        ).drop("pos")
        selected = LookupTable(
            (
                top_values
                if steps
                else top_values.join(large_scopes, "_scope", "left_semi")
            ),
            ["_scope"],
        )
        steps.append(selected.table.withColumn("step", lit(step)))
        if selected.row_count == 0 or step == len(names):
            break
        filtered_df = selected.join(remaining).where(
            has_selected_value & (col("doc_count") > page_size)
        )
        remaining = checkpoint(filtered_df.select("_scope", *unused_fields))
    steps_df = reduce(DataFrame.unionByName, steps)
    return steps_df.select(
        col("_scope").alias("scope"), "step", "field_name", "facet_value", "doc_count"
    )


def follow_links(collection: Collection, query: Query, link_field: str) -> DataFrame:
    """Return the hits of ``query`` and all documents reachable via ``link_field``, each with its minimum ``hops``.

    A link holds the key of one other document; dangling links and cycles add no rows. Links are self-joined
    after each iteration (pointer doubling), so a chain of length n takes about log2(n) iterations.
    """
    key = col(collection.key)
    link = collection.field(link_field).column
    edges = collection.docs.where(link != key).select(
        key.alias("_at"), link.alias("_to")
    )
    visited = collection.where(query).docs.select(
        key.alias("_at"), lit(0).alias("hops")
    )
    stride = 1
    while True:
        # Invariant: ``visited`` holds every key fewer than ``stride`` hops away, and each edge spans ``stride`` hops.
        edge_lookup = LookupTable(edges, ["_at"])
        if edge_lookup.row_count == 0:
            break
        frontier = edge_lookup.join(visited).select(
            col("_to").alias("_at"), (col("hops") + stride).alias("hops")
        )
        visited = checkpoint(
            visited.unionByName(frontier)
            .groupBy("_at")
            .agg(F.min("hops").alias("hops"))
        )
        stride *= 2
        if visited.where(col("hops") == stride - 1).isEmpty():
            break
        in_edges = edge_lookup.table.toDF("_from", "_at")
        edges = (
            edge_lookup.join(in_edges)
            .select("_from", "_to")
            .where(col("_from") != col("_to"))
            .toDF("_at", "_to")
        )
    return LookupTable(
        visited.withColumnRenamed("_at", collection.key), [collection.key]
    ).join(collection.docs)
