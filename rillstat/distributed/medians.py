"""Exact medians for groups of any size.

Spark's ``median`` holds all of a group's distinct values in one task, which does not scale to a
high-volume site or a whole month. Groups are therefore counted first: small ones are sorted in
memory, and large ones use a distributed cumulative count to locate the median.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, isnotnull, lit, sort_array

from rillstat.distributed.groups import split_by_group_size
from rillstat.distributed.joins import lookup_join
from rillstat.distributed.ordering import GroupOrder
from rillstat.functions.arrays import lower_middle, midpoint, sorted_median

# Maximum number of values per group that a task may hold in memory.
MAX_IN_MEMORY_VALUES = 100_000


def weighted_medians(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight: Column,
    lower: bool = False,
) -> DataFrame:
    """Compute the weighted ``median`` per group without collecting a group in one task.

    ``value_col`` must be non-null. ``lower`` selects the lower of two middle values instead of their average.
    """
    counts = df.groupBy(*keys, value_col).agg(F.sum(weight).alias("_weight"))
    return medians_from_counts(counts, keys, value_col, "_weight", lower)


def medians_from_counts(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    lower: bool = False,
) -> DataFrame:
    """Compute weighted medians from pre-aggregated counts with one row per group and value."""
    counts = counts.select(*keys, value_col, col(weight_col).alias("_weight"))
    order = GroupOrder(keys, value_col)
    cumulative_df = order.running_sums(order.slice(counts), _weight=col("_weight"))
    # The one or two middle values are those whose rank range includes the halfway point.
    start = col("_weight_before")
    total = col("_weight_total")
    middle_df = cumulative_df.filter(
        (2 * start <= total) & (2 * (start + col("_weight")) >= total)
    )
    median = F.min(value_col) if lower else midpoint(F.min(value_col), F.max(value_col))
    return middle_df.groupBy(*keys).agg(median.alias("median"))


def aggregate_with_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    *aggregates: Column,
    name: str = "median_value",
    lower: bool = False,
    in_memory: int = MAX_IN_MEMORY_VALUES,
) -> DataFrame:
    """Compute ``df.groupBy(keys).agg(aggregates)`` and append the exact median of ``value_col``, ignoring nulls.

    ``df`` is scanned more than once, so materialize it first if it is expensive to compute.
    """
    small_df, large_df = split_by_group_size(df, keys, in_memory)
    median_func = lower_middle if lower else sorted_median
    small_stats = small_df.groupBy(*keys).agg(
        *aggregates, sort_array(collect_list(value_col)).alias(name)
    )
    small_stats = small_stats.withColumn(name, median_func(col(name)))
    if large_df is None:
        return small_stats
    medians = weighted_medians(
        large_df.filter(isnotnull(value_col)), keys, value_col, lit(1), lower
    )
    large_stats = (
        large_df.groupBy(*keys).agg(*aggregates)
        if aggregates
        else large_df.select(*keys).distinct()
    )
    return small_stats.unionByName(
        lookup_join(large_stats, medians.withColumnRenamed("median", name), keys)
    )
