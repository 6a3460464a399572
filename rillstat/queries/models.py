"""Statistical and ML models. Predictive models are evaluated on ``year`` and trained only on earlier years."""

from pyspark.sql import DataFrame, SparkSession

from rillstat.models import censored, classifiers, clusters, regression
from rillstat.models.adjusted_index import site_adjusted_index
from rillstat.models.forecast import forecast_months
from rillstat.models.surface import estimate_concentration_grid
from rillstat.queries.cleaning import (
    RESULTS_CLEAN_SQL,
    landed_results,
    nitrate_results_clean,
    results_clean,
    sites_master,
)

HOLDOUT_YEAR = 2025


def censored_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Kaplan-Meier distribution of concentrations under mixed reporting limits, without substitution."""
    return censored.kaplan_meier(results_clean(spark, data_dir))


CENSORED_DISTRIBUTION_SQL = f"""
WITH levels AS (
    SELECT chemical, water_type,
        if(censored, rl_raw, value_std) AS concentration,
        count(*) FILTER (NOT censored) AS n_detected,
        sum(count(*)) OVER (PARTITION BY chemical, water_type ORDER BY concentration)::BIGINT AS n_at_or_below
    FROM (SELECT *, is_nondetect AND rl_raw IS NOT NULL AS censored FROM ({RESULTS_CLEAN_SQL}))
    WHERE value_std IS NOT NULL
    GROUP BY chemical, water_type, concentration
)
SELECT *, coalesce(product(1 - n_detected / n_at_or_below) OVER higher, 1) AS cdf
FROM levels
WHERE n_detected > 0
WINDOW higher AS (
    PARTITION BY chemical, water_type ORDER BY concentration DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
"""


def censored_lognormal_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a maximum-likelihood lognormal per month, treating non-detects as left-censored at their reporting limit."""
    return censored.describe_fits(
        censored.fit_lognormal(results_clean(spark, data_dir))
    )


def nondetect_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each non-detect with its expected value under the monthly fit, as an alternative to half the limit."""
    results = results_clean(spark, data_dir)
    return censored.impute_nondetects(results, censored.fit_lognormal(results))


def site_adjusted_monthly_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly index that controls for changes in which sites were sampled."""
    return site_adjusted_index(results_clean(spark, data_dir))


def seasonal_trend_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a long-term trend and annual seasonality for each watershed."""
    return regression.fit_trend_and_seasonality(
        results_clean(spark, data_dir), sites_master(spark, data_dir)
    )


def water_type_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a water type for every site, as a suggestion where no keyword rule matches."""
    return classifiers.predict_water_type(
        landed_results(spark, data_dir), sites_master(spark, data_dir)
    )


def exceedance_risk_model(
    spark: SparkSession, data_dir: str, year: int = HOLDOUT_YEAR
) -> DataFrame:
    """Return each site's predicted probability of nitrate exceeding 10 mg/L in ``year``, and the observed outcome."""
    return classifiers.predict_exceedance(nitrate_results_clean(spark, data_dir), year)


def site_season_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sites into four clusters by seasonal nitrate profile, exposing patterns that the pooled test hides."""
    return clusters.cluster_profiles(
        clusters.build_quarterly_profiles(nitrate_results_clean(spark, data_dir))
    )


def site_monthly_forecast(
    spark: SparkSession, data_dir: str, year: int = HOLDOUT_YEAR
) -> DataFrame:
    """Return each site's forecast and observed monthly concentrations for ``year``."""
    return forecast_months(results_clean(spark, data_dir), year)


def concentration_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate concentrations between monitored sites onto a grid, with uncertainty estimates."""
    return estimate_concentration_grid(
        results_clean(spark, data_dir), sites_master(spark, data_dir)
    )
