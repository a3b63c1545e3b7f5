"""Result grouping: the top documents for each value of a field.

Documents with a null value form one group. Groups are ordered by their first document in the main sort,
regardless of the sort within each group. Every step reduces a group before the shuffle, so heavily
skewed groups are safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    inline,
    lit,
    min_by,
    struct,
    when,
)

from facetframe.collection import Collection, quoted
from facetframe.errors import InvalidRequest
from facetframe.operators.ranking import SHALLOW_PAGE_DEPTH, page, top_n_per_group
from facetframe.plans.ordering import Order, Sort
from facetframe.plans.request import Grouping


def collapse(hits: Collection, field: str, sort: Sequence[Sort]) -> Collection:
    """Return the first document of each group with its ``group_size``, using a single aggregation.

    All columns of ``hits`` pass through the aggregation, so drop unneeded columns first.
    """
    doc_struct = struct(*map(quoted, hits.docs.columns))
    group_heads = hits.docs.groupBy(_group_key(hits, field).alias("_group")).agg(
        min_by(doc_struct, Order(hits, sort).key()).alias("_head"),
        count("*").alias("group_size"),
    )
    return hits.with_docs(group_heads.select("_head.*", "group_size"))


def top_docs_per_group(
    hits: Collection, field: str, sort: Sequence[Sort], limit: int
) -> DataFrame:
    """Return the top ``limit`` documents of each group, with their ``pos_in_group``."""
    return top_n_per_group(
        hits.docs,
        [_group_key(hits, field)],
        Order(hits, sort).columns(),
        limit,
        "pos_in_group",
    )


def grouped_docs(
    hits: Collection,
    grouping: Grouping,
    sort: Sequence[Sort],
    start: int = 0,
    size: int | None = None,
) -> DataFrame:
    """Return the top documents for a page of groups, with ``group_pos``, ``group_size`` and ``pos_in_group``."""
    group_key = _group_key(hits, grouping.field)
    summary = hits.docs.groupBy(group_key.alias("_group")).agg(
        F.min(Order(hits, sort).key()).alias("_first"), count("*").alias("group_size")
    )
    groups = page(
        summary, [col("_first")], start, size, "group_pos", col("_first")
    ).drop("_first")
    join_condition = group_key.eqNullSafe(col("_group"))

    def get_top_docs(docs: DataFrame) -> DataFrame:
        return top_docs_per_group(
            hits.with_docs(docs), grouping.field, grouping.sort or sort, grouping.limit
        )

    if size is not None and size <= SHALLOW_PAGE_DEPTH:
        # The page size bounds the broadcast, and joining first avoids ranking the hits of other groups.
        return get_top_docs(hits.docs.join(broadcast(groups), join_condition)).drop(
            "_group"
        )
    return get_top_docs(hits.docs).join(groups, join_condition).drop("_group")


def flat_page(
    hits: Collection,
    grouping: Grouping,
    sort: Sequence[Sort],
    start: int,
    size: int | None,
    pos_column: str = "pos",
) -> DataFrame:
    """Return each group's top documents as a flat list in group order. Pagination and ``pos_column`` count documents."""
    # Every group contributes at least one document, so only the first start + size groups can appear on the page.
    docs = grouped_docs(hits, grouping, sort, 0, None if size is None else start + size)
    return page(docs, [col("group_pos"), col("pos_in_group")], start, size, pos_column)


def nested_page(
    hits: Collection,
    grouping: Grouping,
    sort: Sequence[Sort],
    start: int,
    size: int | None,
    fields: Sequence[str],
) -> DataFrame:
    """Return one row per group: ``group_pos, group_value, group_size`` and its top ``docs``. Pagination counts groups."""
    ranked_doc = struct("pos_in_group", struct(*hits.columns(fields)).alias("doc"))
    sorted_docs = array_sort(
        collect_list(ranked_doc),
        lambda a, b: (a["pos_in_group"] - b["pos_in_group"]).cast("int"),
    )
    return (
        grouped_docs(hits, grouping, sort, start, size)
        .groupBy(
            "group_pos",
            _group_key(hits, grouping.field).alias("group_value"),
            "group_size",
        )
        .agg(sorted_docs["doc"].alias("docs"))
    )


def count_groups(hits: Collection, fields: Sequence[str]) -> DataFrame:
    """Compute the exact ``num_found`` and ``num_groups`` per ``group_field`` in one scan, even if there are no hits."""
    names = list(dict.fromkeys(fields))
    aliases = [f"_group{index}" for index in range(len(names))]
    group_keys = hits.docs.select(
        *(_group_key(hits, name).alias(alias) for name, alias in zip(names, aliases))
    )
    group_field = coalesce(
        *(when(F.grouping(alias) == 0, name) for name, alias in zip(names, aliases))
    )
    groups = group_keys.groupingSets([[alias] for alias in aliases], *aliases).agg(
        group_field.alias("_field"), count("*").alias("_size")
    )
    totals = [
        struct(
            lit(name).alias("group_field"),
            coalesce(F.sum(when(col("_field") == name, col("_size"))), lit(0)).alias(
                "num_found"
            ),
            count_if(col("_field") == name).alias("num_groups"),
        )
        for name in names
    ]
    return groups.agg(array(*totals).alias("_totals")).select(inline("_totals"))


def _group_key(hits: Collection, name: str) -> Column:
    field = hits.field(name)
    if field.is_list:
        raise InvalidRequest(f"cannot group on the list field {name}")
    return field.column
