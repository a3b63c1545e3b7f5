"""A size-bounded split-block Bloom filter, implemented with an aggregation and a broadcast join.

A key's hash selects one block of eight 64-bit words and one bit in each word (Putze, Sanders and Singler, *Cache-,
hash- and space-efficient Bloom filters*, 2007). Each block is a row, so building the filter is a ``bit_or`` per block
and probing it is one hash lookup. At 16 bits per key, the false positive rate is about 0.1%.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.types import DataType, IntegralType

from facetframe.collection import quoted
from facetframe.functions.values import reduce_balanced, holds
from facetframe.scratch import checkpoint

_WORD_COLUMNS = tuple(f"_bloom_word{index}" for index in range(8))
_BLOCK, _HASH = "_bloom_block", "_bloom_hash"
_BLOCK_BYTES = 8 * len(_WORD_COLUMNS)
_BITS_PER_KEY = 16
# With fewer bits per key, most absent keys would be false positives.
_MIN_BITS_PER_KEY = 4


class BloomFilter:
    """A Bloom filter of at most ``max_bytes`` over the ``keys`` columns of ``table``, which has ``count`` rows."""

    def __init__(
        self, table: DataFrame, keys: Sequence[str], count: int, max_bytes: int
    ):
        self._keys = keys
        self.block_count = max(
            min(math.ceil(count * _BITS_PER_KEY / 8), max_bytes) // _BLOCK_BYTES, 1
        )
        words = [
            bit_or(_bit(index)).alias(word) for index, word in enumerate(_WORD_COLUMNS)
        ]
        self._blocks = checkpoint(self._hashed(table).groupBy(_BLOCK).agg(*words))

    @staticmethod
    def is_useful(count: int, max_bytes: int) -> bool:
        return count * _MIN_BITS_PER_KEY <= 8 * max_bytes

    @staticmethod
    def can_compare(left_type: DataType, right_type: DataType) -> bool:
        """Return whether equal values of the two types are guaranteed to have equal hashes."""
        if isinstance(left_type, IntegralType) and isinstance(right_type, IntegralType):
            return True
        return (
            left_type == right_type
            and "collate" not in left_type.simpleString().lower()
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows whose keys may be in the table and rows whose keys definitely are not, without a shuffle."""
        probed = self._hashed(df).join(broadcast(self._blocks), _BLOCK, "left")
        bit_checks = (
            col(word).bitwiseAND(_bit(index)) != 0
            for index, word in enumerate(_WORD_COLUMNS)
        )
        might_contain = holds(reduce_balanced(operator.and_, bit_checks))
        columns = list(map(quoted, df.columns))
        return probed.where(might_contain).select(columns), probed.where(
            ~might_contain
        ).select(columns)

    def _hashed(self, df: DataFrame) -> DataFrame:
        is_integer = {
            key: isinstance(df.schema[key].dataType, IntegralType) for key in self._keys
        }
        key_columns = [
            quoted(key).cast("bigint") if is_integer[key] else quoted(key)
            for key in self._keys
        ]
        hashed = df.withColumn(_HASH, xxhash64(*key_columns))
        return hashed.withColumn(_BLOCK, pmod(xxhash64(_HASH), lit(self.block_count)))


def _bit(word_index: int) -> Column:
    """Return the single-bit mask for the word at ``word_index``, selected by six bits of the hash."""
    bit_position = shiftrightunsigned(_HASH, 6 * word_index).bitwiseAND(63).cast("int")
    return call_function("shiftleft", lit(1).cast("bigint"), bit_position)
