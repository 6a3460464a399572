"""Queries comparing summer and winter concentrations."""

from pyspark.sql import DataFrame, SparkSession

from rillstat.operators import seasons
from rillstat.operators.colocation import group_colocated_sites
from rillstat.queries.cleaning import MEASUREMENTS_SQL, results_clean, sites_master
from rillstat.resampling import seasonal


def seasonal_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summer minus winter mean per chemical and water type, with a site-bootstrap interval and p-value."""
    return seasonal.compare_seasons(results_clean(spark, data_dir))


def seasonal_test_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the seasonal test with the standard cluster bootstrap, weighting each site by its draw count."""
    return seasonal.compare_seasons(results_clean(spark, data_dir), count_repeats=True)


def seasonal_replicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bootstrap replicates of the summer and winter means used by the seasonal test."""
    return seasonal.season_replicates(results_clean(spark, data_dir))


def seasonal_test_by_watershed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the seasonal test per watershed, controlling the false discovery rate across watersheds."""
    return seasonal.compare_seasons_by_watershed(
        results_clean(spark, data_dir), sites_master(spark, data_dir)
    )


def seasonal_test_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weighted seasonal test, resampling co-located sites as one cluster because they are not independent."""
    locations = group_colocated_sites(sites_master(spark, data_dir))
    return seasonal.compare_seasons_by_location(
        results_clean(spark, data_dir), locations
    )


def seasonal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seasonal test's counts and effect, without the cost of bootstrapping."""
    return seasons.pooled_effects(results_clean(spark, data_dir))


SEASONAL_EFFECT_SQL = f"""
SELECT chemical, water_type,
    count(*) FILTER (season = 'summer') AS n_a,
    count(*) FILTER (season = 'winter') AS n_b,
    avg(value_std) FILTER (season = 'summer') - avg(value_std) FILTER (season = 'winter') AS effect
FROM ({MEASUREMENTS_SQL})
GROUP BY ALL
HAVING effect IS NOT NULL
"""


def seasonal_test_paired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare summer and winter paired by site, so that changes in the site mix do not confound the effect."""
    return seasons.paired_effects(results_clean(spark, data_dir))


SEASONAL_TEST_PAIRED_SQL = f"""
SELECT chemical, water_type,
    count(*) AS n_sites,
    avg(difference) AS effect,
    median(difference) AS median_effect,
    stddev_samp(difference) / sqrt(count(*)) AS std_error
FROM (
    SELECT chemical, water_type, site_id,
        avg(value_std) FILTER (season = 'summer') - avg(value_std) FILTER (season = 'winter') AS difference
    FROM ({MEASUREMENTS_SQL})
    GROUP BY ALL
)
WHERE difference IS NOT NULL
GROUP BY ALL
"""


def seasonal_effect_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the summer-winter difference per year to check its consistency over time."""
    return seasons.yearly_effects(results_clean(spark, data_dir))


SEASONAL_EFFECT_BY_YEAR_SQL = f"""
SELECT *, mean_summer - mean_winter AS effect
FROM (
    SELECT chemical, water_type, year(sample_date + INTERVAL 1 MONTH)::INTEGER AS season_year,
        count(*) FILTER (season = 'summer') AS n_summer,
        count(*) FILTER (season = 'winter') AS n_winter,
        count(*) FILTER (season = 'other') AS n_other,
        avg(value_std) FILTER (season = 'summer') AS mean_summer,
        avg(value_std) FILTER (season = 'winter') AS mean_winter,
        avg(value_std) FILTER (season = 'other') AS mean_other
    FROM ({MEASUREMENTS_SQL})
    GROUP BY ALL
)
"""


def seasonal_site_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's leave-one-out influence on the seasonal effect."""
    return seasons.site_influence(results_clean(spark, data_dir))


SEASONAL_SITE_INFLUENCE_SQL = f"""
SELECT chemical, water_type, site_id, n_a, n_b,
    sum(sum_a) OVER whole / sum(n_a) OVER whole - sum(sum_b) OVER whole / sum(n_b) OVER whole AS effect,
    sum(sum_a) OVER rest / sum(n_a) OVER rest - sum(sum_b) OVER rest / sum(n_b) OVER rest AS effect_without
FROM (
    SELECT chemical, water_type, site_id,
        count(*) FILTER (season = 'summer') AS n_a, sum(value_std) FILTER (season = 'summer') AS sum_a,
        count(*) FILTER (season = 'winter') AS n_b, sum(value_std) FILTER (season = 'winter') AS sum_b
    FROM ({MEASUREMENTS_SQL})
    WHERE season <> 'other'
    GROUP BY ALL
)
WINDOW
    whole AS (PARTITION BY chemical, water_type),
    rest AS (whole ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
QUALIFY effect IS NOT NULL
"""
