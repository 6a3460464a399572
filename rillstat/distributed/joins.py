"""Skew-tolerant joins and a union helper."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

# Approximate maximum rows per key and salt bucket on each side of a salted join.
BAND_ROWS = 2_000


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a lookup table with few rows per key.

    ``lookup_df`` is broadcast only if it qualifies under ``broadcast_if_small`` or the session's
    threshold. Otherwise Spark shuffles both sides and splits skewed partitions across tasks. This
    skew join optimization requires a dedicated shuffle on each side, which a table just grouped by
    ``keys`` would skip. Null-safe equality hashes differently from the plain keys, which forces
    that shuffle; it also lets null keys match each other.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def salted_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join two DataFrames that may both be skewed. Each needs a ``salt`` column that varies by row.

    A hot key produces far more pairs than its size in bytes suggests, so Spark would not split it.
    Its rows are hashed into salt buckets on each side, and each bucket pair becomes a separate join key.
    """
    sides = {"_left": left, "_right": right}
    tagged_keys = union_by_name(
        df.select(*keys, lit(name).alias("_side")) for name, df in sides.items()
    )
    bucket_counts = [
        ceil(count_if(col("_side") == name) / BAND_ROWS).alias(name) for name in sides
    ]
    skewed_keys = (
        tagged_keys.groupBy(*keys).agg(*bucket_counts).filter("_left * _right > 1")
    )

    def add_salt(side: str, other_side: str) -> DataFrame:
        df = lookup_join(sides[side], skewed_keys, keys).fillna(1, list(sides))
        df = df.withColumn(side, pmod(xxhash64("salt"), side)).drop("salt")
        return df.withColumn(other_side, explode(sequence(lit(0), col(other_side) - 1)))

    return (
        add_salt("_left", "_right")
        .join(add_salt("_right", "_left").hint("merge"), [*keys, *sides])
        .drop(*sides)
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)
