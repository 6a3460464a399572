"""Per-site time series reports."""

from pyspark.sql import DataFrame, SparkSession

from rillstat.operators import series
from rillstat.queries.cleaning import (
    MEASUREMENTS_SQL,
    RESULTS_CLEAN_SQL,
    nitrate_results_clean,
    results_clean,
)


def site_rolling_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's monthly series with a 12-month rolling mean, a 12-month lag and sampling gaps."""
    return series.compute_rolling_year_stats(results_clean(spark, data_dir))


SITE_ROLLING_YEAR_SQL = f"""
WITH readings AS ({MEASUREMENTS_SQL}), history AS (
    SELECT site_id, chemical, months.month_start, value_std,
        datediff('month', readings.month_start, months.month_start) AS age
    FROM (SELECT DISTINCT site_id, chemical, month_start FROM readings) months
    JOIN readings USING (site_id, chemical)
)
SELECT site_id, chemical, month_start,
    avg(value_std) FILTER (age = 0) AS mean_value,
    count(*) FILTER (age BETWEEN 0 AND 11) AS n_12,
    avg(value_std) FILTER (age BETWEEN 0 AND 11) AS mean_12,
    avg(value_std) FILTER (age = 12) AS mean_year_before,
    (min(age) FILTER (age > 0) - 1)::INTEGER AS gap_months
FROM history
GROUP BY ALL
"""


def site_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the seasonal Kendall trend test for each site and chemical with at least 24 sampled months."""
    return series.compute_seasonal_kendall(results_clean(spark, data_dir))


SITE_TRENDS_SQL = f"""
WITH months AS (
    SELECT site_id, chemical, month(sample_date) AS month_no, sample_year, quantile_disc(value_std, 0.5) AS level
    FROM ({MEASUREMENTS_SQL})
    GROUP BY ALL
), pairs AS (
    SELECT site_id, chemical,
        count(*) AS n_pairs,
        sum(sign(later.level - earlier.level))::BIGINT AS s_score,
        median((later.level - earlier.level) / (later.sample_year - earlier.sample_year)) AS slope
    FROM months earlier JOIN months later USING (site_id, chemical, month_no)
    WHERE later.sample_year > earlier.sample_year
    GROUP BY ALL
), sets AS (
    SELECT site_id, chemical, count(*) AS k, if(grouping(level) = 1, 1, -1) AS direction
    FROM months
    GROUP BY site_id, chemical, month_no, ROLLUP (level)
), spread AS (
    SELECT site_id, chemical,
        sum(k) FILTER (direction = 1)::BIGINT AS n_months,
        sum(direction * k * (k - 1) * (2 * k + 5)) / 18 AS variance
    FROM sets
    GROUP BY ALL
)
SELECT site_id, chemical, n_months, n_pairs, s_score, slope,
    if(s_score = 0, 0, (s_score - sign(s_score)) / sqrt(variance)) AS z_score
FROM spread JOIN pairs USING (site_id, chemical)
WHERE n_months >= 24
"""


def nutrient_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the nitrogen-to-phosphorus molar ratio for each site and date where both were measured."""
    return series.compute_molar_ratios(results_clean(spark, data_dir))


NUTRIENT_RATIOS_SQL = f"""
SELECT site_id, sample_date,
    count(*) FILTER (chemical = 'nitrate') AS n_nitrate,
    count(*) FILTER (chemical = 'ortho') AS n_ortho,
    avg(value_std) FILTER (chemical = 'nitrate') AS nitrate_mean,
    avg(value_std) FILTER (chemical = 'ortho') AS ortho_mean,
    (nitrate_mean / 14.007) / (ortho_mean / 30.974) AS molar_ratio,
    bool_or(is_nondetect) AS any_nondetect
FROM ({MEASUREMENTS_SQL})
WHERE value_std > 0
GROUP BY site_id, sample_date
HAVING n_nitrate > 0 AND n_ortho > 0
"""


def nitrate_exceedance_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which a site stayed above the drinking-water limit of 10 mg/L nitrate as N."""
    return series.find_exceedance_episodes(nitrate_results_clean(spark, data_dir))


NITRATE_EXCEEDANCE_EPISODES_SQL = f"""
WITH days AS (
    SELECT site_id, sample_date, max(value_std) AS peak
    FROM ({MEASUREMENTS_SQL})
    WHERE chemical = 'nitrate'
    GROUP BY ALL
)
SELECT high.site_id,
    min(high.sample_date) AS start_date,
    max(high.sample_date) AS end_date,
    count(*) AS n_days,
    max(high.peak) AS peak_value,
    low.sample_date AS cleared_date
FROM (FROM days WHERE peak > 10) high
ASOF LEFT JOIN (FROM days WHERE peak <= 10) low ON high.site_id = low.site_id AND high.sample_date < low.sample_date
GROUP BY ALL
"""


def site_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find per-site outliers, such as spikes and unit errors, using the median absolute deviation."""
    return series.find_outliers(results_clean(spark, data_dir))


SITE_OUTLIERS_SQL = f"""
SELECT *, quantile_disc(abs(value_std - site_median), 0.5) OVER (PARTITION BY site_id, chemical) AS site_mad
FROM (
    SELECT result_id, site_id, chemical, sample_date, unit_raw, value_std,
        quantile_disc(value_std, 0.5) OVER series AS site_median
    FROM ({RESULTS_CLEAN_SQL})
    WHERE value_std IS NOT NULL
    WINDOW series AS (PARTITION BY site_id, chemical)
    QUALIFY count(*) OVER series >= 12
)
QUALIFY site_mad > 0 AND abs(value_std - site_median) > 10 * site_mad
"""
