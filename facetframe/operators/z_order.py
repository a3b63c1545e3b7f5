"""Z-ordering: a single sort key that clusters rows with similar values across several fields (Morton, 1966)."""

from __future__ import annotations

import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    from_json,
    get,
    getbit,
    lit,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from facetframe.collection import Collection
from facetframe.errors import InvalidRequest
from facetframe.functions.values import reduce_balanced
from facetframe.plans.ordering import Order, asc

MAX_FIELDS = 5
_RANK_BITS = 12
_SAMPLE_SIZE = 16 << _RANK_BITS
_JSON_OPTIONS = {"timeZone": "UTC"}


def with_z_values(
    collection: Collection, fields: Sequence[str], doc_count: int, output_col: str
) -> DataFrame:
    """Add each document's Z-value, the interleaved bits of its ranks in ``fields``, as ``output_col``.

    Using ranks instead of raw values makes the result independent of skew and data type. A hash of the key acts as a
    salt, distributing documents with the same value (or null) evenly over that value's range of ranks. The ranks are
    estimated from a bounded sample, which only affects the ordering. ``doc_count``, the number of documents in the
    collection, determines the sampling fraction.
    """
    if not 0 < len(fields) <= MAX_FIELDS:
        raise InvalidRequest(f"a Z-order needs from 1 to {MAX_FIELDS} fields")
    # Constructed only for validation: raises if any field is not sortable.
    Order(collection, map(asc, fields))
    salt = F.hash(collection.field(collection.key).column).alias("spread")
    sort_keys = [
        struct(collection.field(field).column.alias("value"), salt) for field in fields
    ]
    sample_df = collection.docs.sample(
        min(_SAMPLE_SIZE / max(doc_count, 1), 1.0), seed=0
    )
    sorted_df = sample_df.agg(
        *(
            sort_array(collect_list(key)).alias(f"_rank{n}")
            for n, key in enumerate(sort_keys)
        )
    )
    boundaries = sorted_df.select(
        *(
            to_json(_quantile_boundaries(col(name)), _JSON_OPTIONS)
            for name in sorted_df.columns
        )
    ).first()

    ranks = {
        column.name: _binary_search_rank(
            from_json(lit(boundaries_json), column.dataType, _JSON_OPTIONS), sort_key
        )
        for column, boundaries_json, sort_key in zip(
            sorted_df.schema, boundaries, sort_keys
        )
    }
    bits = [
        shiftleft(getbit(rank_col, lit(bit)).cast("bigint"), bit * len(fields) + offset)
        for offset, rank_col in enumerate(reversed(ranks))
        for bit in range(_RANK_BITS)
    ]
    return (
        collection.docs.withColumns(ranks)
        .withColumn(output_col, reduce_balanced(operator.add, bits))
        .drop(*ranks)
    )


def _quantile_boundaries(sorted_keys: Column) -> Column:
    ranks = sequence(lit(1), lit(2**_RANK_BITS - 1))
    return transform(
        ranks,
        lambda rank: get(sorted_keys, shiftright(rank * size(sorted_keys), _RANK_BITS)),
    )


def _binary_search_rank(boundaries: Column, sort_key: Column) -> Column:
    """Count the sorted ``boundaries`` that are less than ``sort_key``, using binary search."""

    def advance(rank: Column, step: Column) -> Column:
        return when(get(boundaries, rank + step - 1) < sort_key, rank + step).otherwise(
            rank
        )

    return aggregate(
        lit([1 << bit for bit in reversed(range(_RANK_BITS))]), lit(0), advance
    )
