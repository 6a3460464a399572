"""Bloom filter for isolating rows with given keys, so the remaining rows can skip the shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    xxhash64,
)

from rillstat.distributed.scratch import materialize

_NUM_WORDS = 2**19


class BloomFilter:
    """A Bloom filter over ``keys_df``, stored as a table of 64-bit words that is always small enough to broadcast.

    There are no false negatives, but the false positive rate rises beyond a few million keys. Rows with
    equal keys always get the same result, so exact processing of the matching rows misses nothing.
    """

    def __init__(self, keys_df: DataFrame):
        digest = xxhash64(*keys_df.columns)

        def mask(start: int) -> Column:
            return call_function(
                "shiftleft",
                lit(1).cast("long"),
                _extract_bits(digest, start, 64).cast("int"),
            )

        self._word = _extract_bits(digest, 18, _NUM_WORDS)
        self._bits = mask(0).bitwiseOR(mask(6)).bitwiseOR(mask(12))
        self._words = materialize(
            keys_df.groupBy(self._word.alias("_word")).agg(
                bit_or(self._bits).alias("_bits")
            )
        )

    def caught(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key might be in the filter."""
        return self._join(df, "left_semi")

    def passed(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return self._join(df, "left_anti")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        might_contain = (col("_word") == self._word) & (
            col("_bits").bitwiseAND(self._bits) == self._bits
        )
        return df.join(broadcast(self._words), might_contain, how)


def _extract_bits(digest: Column, start: int, num_buckets: int) -> Column:
    return shiftright(digest, start).bitwiseAND(num_buckets - 1)
