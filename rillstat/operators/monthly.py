"""Monthly summaries of cleaned results that need no resampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    first,
    isnotnull,
    percentile,
    sqrt,
    try_divide,
    when,
)

from rillstat.distributed.joins import lookup_join
from rillstat.distributed.medians import (
    MAX_IN_MEMORY_VALUES,
    aggregate_with_median,
    medians_from_counts,
)
from rillstat.distributed.scratch import materialize, materialize_for_join
from rillstat.functions.chemistry import is_censored
from rillstat.operators.cleaning import filter_dated, filter_measurements
from rillstat.schemas import MONTH_KEYS, SERIES_KEYS


def nondetect_fraction() -> Column:
    """Return an aggregate expression for the fraction of rows that are non-detects."""
    return avg(col("is_nondetect").cast("double"))


def materialize_readings(results: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Materialize only the columns needed to summarize by ``keys``, so that multiple passes do not rerun cleaning."""
    return materialize(results.select(*keys, "site_id", "value_std", "is_nondetect"))


def summarize_groups(results: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``n``, ``n_sites``, ``nd_frac`` and ``mean_value`` for each group with a non-null value.

    ``n`` and the mean cover the non-null values; the site count and non-detect fraction cover all rows.
    """
    return (
        results.groupBy(*keys)
        .agg(
            count("value_std").alias("n"),
            count_distinct("site_id").alias("n_sites"),
            nondetect_fraction().alias("nd_frac"),
            avg("value_std").alias("mean_value"),
        )
        .filter("n > 0")
    )


def summarize_groups_with_median(
    results: DataFrame, keys: Sequence[str], max_in_memory: int = MAX_IN_MEMORY_VALUES
) -> DataFrame:
    """Compute the ``summarize_groups`` statistics and the exact ``median_value`` in one pass over the results.

    That pass counts each group's rows by site and by value, and only the counts are shuffled and materialized.
    If a group has more than ``max_in_memory`` distinct values, the medians are computed by distributed ranking.
    """
    counts = materialize(
        results.groupingSets(
            [[*keys, "site_id"], [*keys, "value_std"]], *keys, "site_id", "value_std"
        ).agg(count("*").alias("n_rows"), count_if("is_nondetect").alias("n_nondetect"))
    )
    value_counts = counts.filter(isnotnull("value_std"))
    n_values = F.sum(when(isnotnull("value_std"), col("n_rows")))
    aggregates = (
        n_values.alias("n"),
        count("site_id").alias("n_sites"),
        # Every row is counted in both grouping sets, which leaves the ratio unchanged.
        (F.sum("n_nondetect") / F.sum("n_rows")).alias("nd_frac"),
        (F.sum(col("value_std") * col("n_rows")) / n_values).alias("mean_value"),
    )
    if (
        value_counts.groupBy(*keys)
        .count()
        .filter(col("count") > max_in_memory)
        .isEmpty()
    ):
        median = percentile("value_std", 0.5, col("n_rows")).alias("median_value")
        return counts.groupBy(*keys).agg(*aggregates, median).filter("n > 0")
    medians = medians_from_counts(
        value_counts, keys, "value_std", "n_rows"
    ).withColumnRenamed("median", "median_value")
    return lookup_join(counts.groupBy(*keys).agg(*aggregates), medians, keys, "inner")


def estimate_months(results: DataFrame) -> DataFrame:
    """Compute the counts, non-detect fraction, mean and median per chemical, water type and month."""
    return summarize_groups_with_median(filter_dated(results), MONTH_KEYS)


def summarize_site_months(results: DataFrame) -> DataFrame:
    """Compute the count, non-detect fraction, mean and median per site, chemical and month with a non-null value."""
    keys = [*SERIES_KEYS, "month_start"]
    return aggregate_with_median(
        materialize(filter_dated(results).select(*keys, "value_std", "is_nondetect")),
        keys,
        "value_std",
        count("value_std").alias("n"),
        nondetect_fraction().alias("nd_frac"),
        avg("value_std").alias("mean_value"),
    ).filter(col("n") > 0)


def compute_clustered_standard_errors(results: DataFrame) -> DataFrame:
    """Compute each monthly mean with a cluster-robust standard error that allows for within-site correlation.

    A site's residual is its count ``k`` times the difference between its mean and the monthly mean. Squared
    residuals are summed in a second pass, since the expanded formula would suffer catastrophic cancellation.
    """
    per_site = materialize(
        filter_measurements(results)
        .groupBy(*MONTH_KEYS, "site_id")
        .agg(count("*").alias("k"), F.sum("value_std").alias("total"))
        .drop("site_id")
    )
    monthly_means = per_site.groupBy(*MONTH_KEYS).agg(
        (F.sum("total") / F.sum("k")).alias("mean_value")
    )
    residual = col("total") - col("k") * col("mean_value")
    n_clusters = count("*")
    return (
        lookup_join(per_site, materialize_for_join(monthly_means), MONTH_KEYS, "inner")
        .groupBy(*MONTH_KEYS)
        .agg(
            F.sum("k").alias("n"),
            n_clusters.alias("n_clusters"),
            first("mean_value").alias("mean_value"),
            (
                sqrt(
                    try_divide(n_clusters, n_clusters - 1) * F.sum(residual * residual)
                )
                / F.sum("k")
            ).alias("std_error"),
        )
    )


def compute_substitution_sensitivity(results: DataFrame) -> DataFrame:
    """Compute each monthly mean with non-detects set to zero, half their limit or their full limit, or excluded."""
    censored = is_censored()
    value = col("value_std")
    return (
        filter_measurements(results)
        .groupBy(*MONTH_KEYS)
        .agg(
            count("*").alias("n"),
            count_if(censored).alias("n_substituted"),
            avg(when(censored, 0.0).otherwise(value)).alias("mean_zero"),
            avg(value).alias("mean_half"),
            avg(when(censored, col("rl_raw")).otherwise(value)).alias("mean_full"),
            avg(when(~censored, value)).alias("mean_others"),
        )
    )
