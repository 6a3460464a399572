"""Monthly and annual concentration queries."""

from pyspark.sql import DataFrame, SparkSession

from rillstat.distributed.scratch import create_scratch_dir
from rillstat.operators import monthly, sketches
from rillstat.plans.extracts import write_site_sketches
from rillstat.queries.cleaning import DATED_RESULTS_SQL, MEASUREMENTS_SQL, results_clean
from rillstat.resampling import intervals


def agg_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly means and medians per chemical and water type, with 95% site-bootstrap confidence intervals."""
    return intervals.summarize_months(results_clean(spark, data_dir))


def monthly_replicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's 2000 bootstrap replicates, for custom confidence intervals and diagnostics."""
    return intervals.month_replicates(results_clean(spark, data_dir))


def monthly_intervals_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly confidence intervals, resampling each only until it converges."""
    return intervals.stable_month_intervals(results_clean(spark, data_dir))


def monthly_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly counts, non-detect fraction, mean and exact median, without the cost of bootstrapping."""
    return monthly.estimate_months(results_clean(spark, data_dir))


MONTHLY_ESTIMATES_SQL = f"""
SELECT chemical, water_type, month_start,
    count(value_std) AS n,
    count(DISTINCT site_id) AS n_sites,
    avg(is_nondetect::INTEGER) AS nd_frac,
    avg(value_std) AS mean_value,
    median(value_std) AS median_value
FROM ({DATED_RESULTS_SQL})
GROUP BY ALL
HAVING n > 0
"""


def monthly_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly count, non-detect fraction, mean and median per site and chemical."""
    return monthly.summarize_site_months(results_clean(spark, data_dir))


MONTHLY_BY_SITE_SQL = f"""
SELECT site_id, chemical, month_start,
    count(value_std) AS n,
    avg(is_nondetect::INTEGER) AS nd_frac,
    avg(value_std) AS mean_value,
    median(value_std) AS median_value
FROM ({DATED_RESULTS_SQL})
GROUP BY ALL
HAVING n > 0
"""


def monthly_cluster_stderr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly means with site-clustered standard errors, a cheaper alternative to bootstrapping."""
    return monthly.compute_clustered_standard_errors(results_clean(spark, data_dir))


MONTHLY_CLUSTER_STDERR_SQL = f"""
WITH residuals AS (
    SELECT chemical, water_type, month_start, site_id, mean_value,
        count(*) AS k, sum(value_std - mean_value) AS residual
    FROM (
        SELECT *, avg(value_std) OVER (PARTITION BY chemical, water_type, month_start) AS mean_value
        FROM ({MEASUREMENTS_SQL})
    )
    GROUP BY ALL
)
SELECT chemical, water_type, month_start,
    sum(k)::BIGINT AS n,
    count(*) AS n_clusters,
    mean_value,
    sqrt(n_clusters / nullif(n_clusters - 1, 0) * sum(residual * residual)) / n AS std_error
FROM residuals
GROUP BY chemical, water_type, month_start, mean_value
"""


def nondetect_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the sensitivity of each monthly mean to substituting half the reporting limit for non-detects."""
    return monthly.compute_substitution_sensitivity(results_clean(spark, data_dir))


NONDETECT_SENSITIVITY_SQL = f"""
SELECT chemical, water_type, month_start,
    count(*) AS n,
    count(*) FILTER (substituted) AS n_substituted,
    avg(if(substituted, 0, value_std)) AS mean_zero,
    avg(if(substituted, rl_raw / 2, value_std)) AS mean_half,
    avg(if(substituted, rl_raw, value_std)) AS mean_full,
    avg(value_std) FILTER (NOT substituted) AS mean_others
FROM (SELECT *, is_nondetect AND rl_raw IS NOT NULL AS substituted FROM ({MEASUREMENTS_SQL}))
GROUP BY ALL
"""


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate box-plot percentiles per year and over all years."""
    return sketches.estimate_value_quantiles(results_clean(spark, data_dir))


def approx_site_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the monthly sketches and return approximate distinct site counts per month, per year and overall."""
    return write_site_sketches(
        results_clean(spark, data_dir), output_dir or create_scratch_dir(spark)
    )
