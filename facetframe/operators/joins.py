"""Joins of large inputs against a lookup table of unknown size, and membership filters on value tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    IntegralType,
    MapType,
    NumericType,
    StringType,
    StructType,
    VariantType,
)

from facetframe.collection import Collection, quoted
from facetframe.errors import InvalidRequest
from facetframe.functions.values import is_in_list
from facetframe.operators.bloom import BloomFilter
from facetframe.scratch import checkpoint_with_metrics

BROADCAST_BYTES_CONF = "spark.facetframe.join.broadcastBytes"
"""Session setting: the maximum measured size at which a lookup table is broadcast."""
ROWS_PER_TASK_CONF = "spark.facetframe.join.rowsPerTask"
"""Session setting: a join key with more rows than this is salted across several tasks."""
BLOOM_BYTES_CONF = "spark.facetframe.join.bloomBytes"
"""Session setting: the maximum size of a Bloom filter that is broadcast in place of a lookup table."""

_CONF_DEFAULTS = {
    BROADCAST_BYTES_CONF: 64 << 20,
    ROWS_PER_TASK_CONF: 500_000,
    BLOOM_BYTES_CONF: 64 << 20,
}
_PROBES_PER_TASK = 200
_MAX_HOT_KEYS = 100_000
_SMALL_KEY_COUNT = 200
_FIXED_VALUE_BYTES = 16


class LookupTable:
    """A checkpointed table with few rows per join key, against which large inputs are joined.

    If its measured size is within the broadcast threshold, it is broadcast and the large input is never
    shuffled. Otherwise both sides are shuffled, and hot keys in the large input are salted.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self.keys = list(keys)
        row_size = _estimate_size_bytes(struct("*"), table.schema)
        self.table, (self.row_count, size_bytes) = checkpoint_with_metrics(
            table, count("*"), F.sum(row_size)
        )
        self.is_small = (size_bytes or 0) <= get_join_conf(table, BROADCAST_BYTES_CONF)

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df`` to the lookup table. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``."""
        joined = (
            df.join(broadcast(self.table), self.keys, how)
            if self.is_small
            else self._salted(df, how)
        )
        return joined.select(
            *map(quoted, dict.fromkeys([*df.columns, *joined.columns]))
        )

    def screened_join(self, df: DataFrame, how: str) -> DataFrame:
        """Join like :meth:`join`, but shuffle only rows that pass a Bloom filter. Use when most rows have no match.

        With the filter, ``left`` and ``left_anti`` scan ``df`` twice: once for candidates, once for rejected rows.
        """
        key_types = (
            (df.schema[key].dataType, self.table.schema[key].dataType)
            for key in self.keys
        )
        if (
            self.is_small
            or not all(BloomFilter.can_compare(*pair) for pair in key_types)
            or not self._screen
        ):
            return self.join(df, how)
        candidates, unmatched = self._screen.split(df)
        joined = self.join(candidates, how)
        return (
            joined.unionByName(unmatched, allowMissingColumns=True)
            if how in ("left", "left_anti")
            else joined
        )

    @cached_property
    def few_keys(self) -> list | None:
        """The single join key's values, if they are strings or integers and few enough for predicate pushdown."""
        (key,) = self.keys
        is_supported_type = isinstance(
            self.table.schema[key].dataType, (StringType, IntegralType)
        )
        if self.row_count > _SMALL_KEY_COUNT or not is_supported_type:
            return None
        return (
            [row[key] for row in self.table.select(quoted(key)).dropna().collect()]
            if self.row_count
            else []
        )

    def narrowed(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to :attr:`few_keys`, if available, so that Parquet scans can skip row groups."""
        return (
            df
            if self.few_keys is None
            else df.where(is_in_list(quoted(*self.keys), self.few_keys))
        )

    @cached_property
    def _screen(self) -> BloomFilter | None:
        sizes = self.row_count, get_join_conf(self.table, BLOOM_BYTES_CONF)
        return (
            BloomFilter(self.table, self.keys, *sizes)
            if BloomFilter.is_useful(*sizes)
            else None
        )

    def _salted(self, df: DataFrame, how: str) -> DataFrame:
        # Equal keys must hash to the same value, even when their data types differ between the two sides.
        key_hash = xxhash64(
            *(
                quoted(key).try_cast(self.table.schema[key].dataType)
                for key in self.keys
            )
        )
        hot_keys, (hot_key_count,) = self._hot_keys(
            df.select(key_hash.alias("_salt_hash"))
        )
        # The merge hint prevents Spark from broadcasting the table if it underestimates its size.
        if not hot_key_count:
            # Without a salt, input that is already bucketed by the join keys needs no shuffle.
            return df.join(self.table.hint("merge"), self.keys, how)
        salt_count = coalesce("_salt_lanes", lit(1))

        def add_salt_counts(side: DataFrame) -> DataFrame:
            return side.join(broadcast(hot_keys), key_hash == col("_salt_hash"), "left")

        # Salt by partition ID because, unlike a random number, it is stable across task retries.
        left = add_salt_counts(df).withColumn(
            "_salt_lane", spark_partition_id() % salt_count
        )
        right = add_salt_counts(self.table).withColumn(
            "_salt_lane", explode(sequence(lit(0), salt_count - 1))
        )
        left = left.drop("_salt_hash", "_salt_lanes")
        right = right.drop("_salt_hash", "_salt_lanes")
        return left.join(right.hint("merge"), [*self.keys, "_salt_lane"], how).drop(
            "_salt_lane"
        )

    def _hot_keys(self, hashes: DataFrame) -> tuple[DataFrame, list]:
        """Return each hot key's salt count and the number of hot keys. Sampling affects partitioning, not results."""
        rows_per_task = get_join_conf(hashes, ROWS_PER_TASK_CONF)
        fraction = min(1.0, _PROBES_PER_TASK / rows_per_task)
        salt_count = (
            ceil(count("*") / (fraction * rows_per_task))
            .cast("int")
            .alias("_salt_lanes")
        )
        hot_keys = (
            hashes.sample(fraction, seed=0)
            .groupBy("_salt_hash")
            .agg(salt_count)
            .where(col("_salt_lanes") > 1)
        )
        return checkpoint_with_metrics(
            hot_keys.orderBy(desc("_salt_lanes")).limit(_MAX_HOT_KEYS), count("*")
        )


def get_join_conf(df: DataFrame, name: str) -> int:
    """Return a join setting from the Spark session of ``df``, or its default if unset."""
    return int(df.sparkSession.conf.get(name, str(_CONF_DEFAULTS[name])))


def any_of_table(collection: Collection, field: str, values: DataFrame) -> Collection:
    """Return the documents whose ``field`` is in the single-column table ``values``. An empty table matches none."""
    return _filter_by_membership(collection, field, values, "left_semi")


def none_of_table(collection: Collection, field: str, values: DataFrame) -> Collection:
    """Return the complement of :func:`any_of_table`, including documents where the field is missing."""
    return _filter_by_membership(collection, field, values, "left_anti")


def _filter_by_membership(
    collection: Collection, field_name: str, values: DataFrame, how: str
) -> Collection:
    field = collection.field(field_name)
    if field.is_text or len(values.columns) != 1:
        raise InvalidRequest(
            "membership needs a field that is not a text and a table with one column"
        )
    values_df = values.toDF("_value")
    if not (field.is_numeric and isinstance(values_df.schema[0].dataType, NumericType)):
        values_df = values_df.withColumn(
            "_value", col("_value").try_cast(field.value_type)
        )
    value_lookup = LookupTable(values_df.dropna().distinct(), ["_value"])
    if not field.is_list:
        filtered = value_lookup.screened_join(
            collection.docs.withColumn("_value", field.column), how
        )
        return collection.with_docs(filtered.drop("_value"))
    keyed_docs = collection.docs.withColumn(
        "_doc", struct(*collection.columns(collection.identity))
    )
    elements = keyed_docs.select("_doc", explode(field.column).alias("_value"))
    doc_lookup = LookupTable(
        value_lookup.screened_join(elements, "left_semi").select("_doc").distinct(),
        ["_doc"],
    )
    return collection.with_docs(doc_lookup.screened_join(keyed_docs, how).drop("_doc"))


def _estimate_size_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the size in bytes of a value stored in a hash table."""
    fixed_bytes = lit(_FIXED_VALUE_BYTES).cast("bigint")
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_size_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            fixed_bytes,
        )
    if isinstance(data_type, (ArrayType, MapType, VariantType)):
        value = to_json(value)
    elif not isinstance(data_type, (StringType, BinaryType)):
        return fixed_bytes
    return fixed_bytes + coalesce(octet_length(value), lit(0))
