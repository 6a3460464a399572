"""Estimators that treat non-detects as left-censored instead of substituting half the reporting limit."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    count_if,
    desc,
    exp,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    log,
    log1p,
    var_pop,
    when,
)

from rillstat.distributed.filters import filter_without_pushdown
from rillstat.distributed.groups import Columns, apply_per_group, split_by_group_size
from rillstat.distributed.joins import lookup_join
from rillstat.distributed.medians import MAX_IN_MEMORY_VALUES
from rillstat.distributed.ordering import GroupOrder
from rillstat.distributed.scratch import materialize, materialize_for_join
from rillstat.functions.chemistry import is_censored
from rillstat.models.lognormal import (
    N_CENSORED_SUMS,
    censored_terms,
    maximize_likelihood,
    truncated_mean,
)
from rillstat.operators.cleaning import (
    filter_positive_measurements,
    filter_with_concentration,
)
from rillstat.schemas import MONTH_KEYS, WATER_KEYS
from rillstat.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Keeps the fit finite when distinct values are so close that their logarithms are equal.
_MIN_VARIANCE = 1e-32


def kaplan_meier(results: DataFrame) -> DataFrame:
    """Estimate the CDF at each detected concentration, per chemical and water type.

    Uses the product-limit estimator in descending order of concentration (Helsel, "Statistics for
    Censored Environmental Data", 2012). The product is computed as a cumulative sum of logarithms.
    """
    concentration = when(is_censored(), col("rl_raw")).otherwise(col("value_std"))
    counts = (
        filter_with_concentration(results)
        .groupBy(*WATER_KEYS, concentration.alias("concentration"))
        .agg(F.count("*").alias("n"), count_if(~is_censored()).alias("n_detected"))
    )
    descending = GroupOrder(WATER_KEYS, desc("concentration"))
    detected = (
        descending.running_sums(descending.slice(counts), n=col("n"))
        .filter("n_detected > 0")
        .withColumn("n_at_or_below", col("n_total") - col("n_before"))
    )
    log_products = descending.running_sums(
        detected, log_share=log1p(-col("n_detected") / col("n_at_or_below"))
    )
    cdf = exp("log_share_before").alias("cdf")
    return log_products.select(
        *WATER_KEYS, "concentration", "n_detected", "n_at_or_below", cdf
    )


def fit_lognormal(
    results: DataFrame, max_in_memory_rows: int = MAX_IN_MEMORY_VALUES
) -> DataFrame:
    """Return ``n``, ``n_censored`` and the maximum-likelihood ``mu`` and ``sigma`` of each month's log values.

    A month needs two distinct observed values. It is aggregated to one row for all observed values and
    one per reporting limit, then fitted in a single task unless it exceeds ``max_in_memory_rows``.
    """
    summaries = materialize(
        filter_positive_measurements(results)
        .groupBy(*MONTH_KEYS, when(is_censored(), log("rl_raw")).alias("log_limit"))
        .agg(
            F.count("*").alias("n"),
            avg("log_value").alias("centre"),
            greatest(var_pop("log_value"), lit(_MIN_VARIANCE)).alias("variance"),
            (F.min("value_std") < F.max("value_std")).alias("varied"),
        )
        .filter("varied OR log_limit IS NOT NULL")
    )
    small_groups, large_groups = split_by_group_size(
        summaries, MONTH_KEYS, max_in_memory_rows
    )
    fits = apply_per_group(
        small_groups,
        MONTH_KEYS,
        _fit_in_task,
        "n bigint, n_censored bigint, mu double, sigma double",
    )
    return (
        fits
        if large_groups is None
        else fits.unionByName(_fit_distributed(large_groups))
    )


def _fit_in_task(month: pa.Table) -> Columns:
    """Fit a single month in memory, returning no rows if it has no summary of observed values."""
    log_limit, n, mean, variance = (
        month[name].to_numpy() for name in ("log_limit", "n", "centre", "variance")
    )
    is_observed = np.isnan(log_limit)
    if not is_observed.any():
        return {"n": n[:0], "n_censored": n[:0], "mu": mean[:0], "sigma": mean[:0]}
    log_limit, count = log_limit[~is_observed] - mean[is_observed], n[~is_observed]
    initial_sigma = np.sqrt(
        variance[is_observed] + count @ np.minimum(log_limit, 0) ** 2 / n.sum()
    )
    mu, sigma = maximize_likelihood(
        n[is_observed],
        variance[is_observed],
        initial_sigma,
        lambda shift, scale: censored_terms(log_limit, count, shift, scale).sum(
            axis=1, keepdims=True
        ),
    )
    return {
        "n": [n.sum()],
        "n_censored": [count.sum()],
        "mu": mu + mean[is_observed],
        "sigma": sigma,
    }


def _fit_distributed(summaries: DataFrame) -> DataFrame:
    """Fit months with too many limits for one task. Each iteration aggregates in Spark and collects six sums per month."""
    observed = summaries.filter(isnull("log_limit")).select(
        *MONTH_KEYS, col("n").alias("n_observed"), "centre", "variance"
    )
    censored = summaries.filter(isnotnull("log_limit")).select(
        *MONTH_KEYS, "log_limit", "n"
    )
    limits = lookup_join(censored, observed, MONTH_KEYS, "inner").withColumn(
        "gap", col("log_limit") - col("centre")
    )
    months = (
        limits.groupBy(*observed.columns)
        .agg(
            F.sum("n").alias("n_censored"),
            expr("sum(n * pow(least(gap, 0), 2)) AS squares"),
        )
        .toArrow()
    )
    n_observed, mean, variance, n_censored, sum_squares = (
        c.to_numpy() for c in months.drop(list(MONTH_KEYS)).columns
    )
    n = n_observed + n_censored

    def to_monthly_df(**columns: np.ndarray) -> DataFrame:
        return summaries.sparkSession.createDataFrame(
            pa.table({**{key: months[key] for key in MONTH_KEYS}, **columns})
        )

    indexed = materialize(
        lookup_join(limits, to_monthly_df(number=np.arange(len(n))), MONTH_KEYS).select(
            "number", "gap", "n"
        )
    )
    sum_cols = [f"sum_{i}" for i in range(N_CENSORED_SUMS)]

    def sum_censored_terms(shift: np.ndarray, scale: np.ndarray) -> np.ndarray:
        def compute_terms(batches):
            for batch in batches:
                month_idx, centred_limit, count = (
                    column.to_numpy() for column in batch.columns
                )
                terms = censored_terms(
                    centred_limit, count, shift[month_idx], scale[month_idx]
                )
                yield pa.record_batch([month_idx, *terms], ["number", *sum_cols])

        terms_df = indexed.mapInArrow(
            compute_terms,
            ", ".join(["number bigint", *(f"{name} double" for name in sum_cols)]),
        )
        totals = terms_df.groupBy("number").sum(*sum_cols).toArrow().sort_by("number")
        return np.array([column.to_numpy() for column in totals.columns[1:]])

    mu, sigma = maximize_likelihood(
        n_observed, variance, np.sqrt(variance + sum_squares / n), sum_censored_terms
    )
    return to_monthly_df(n=n, n_censored=n_censored, mu=mu + mean, sigma=sigma)


def describe_fits(fits: DataFrame) -> DataFrame:
    """Convert the output of ``fit_lognormal`` to concentration units."""
    stat_exprs = (
        "exp(mu) AS geometric_mean",
        "sigma",
        "exp(mu + sigma * sigma / 2) AS mean_value",
    )
    return fits.selectExpr(*MONTH_KEYS, "n", "n_censored", *stat_exprs)


def impute_nondetects(results: DataFrame, fits: DataFrame) -> DataFrame:
    """Return the censored results of fitted months, with the conditional mean below the limit as ``imputed_value``."""

    @arrow_udf("double")
    def truncated_mean_udf(limit: pa.Array, mu: pa.Array, sigma: pa.Array) -> pa.Array:
        return pa.array(
            truncated_mean(limit.to_numpy(), mu.to_numpy(), sigma.to_numpy())
        )

    columns = [
        "result_id",
        "site_id",
        *WATER_KEYS,
        "sample_date",
        "rl_raw",
        "value_std",
    ]
    censored = materialize(
        filter_without_pushdown(
            filter_positive_measurements(results), is_censored()
        ).select(*columns, "month_start")
    )
    # Laboratories use few distinct limits, so compute the value once per month and limit.
    join_keys = [*MONTH_KEYS, "rl_raw"]
    limits = lookup_join(
        censored.select(*join_keys).distinct(), fits, MONTH_KEYS, "inner"
    )
    imputed = materialize_for_join(
        limits.select(
            *join_keys,
            truncated_mean_udf("rl_raw", "mu", "sigma").alias("imputed_value"),
        )
    )
    return lookup_join(censored, imputed, join_keys, "inner").select(
        *columns, "imputed_value"
    )
