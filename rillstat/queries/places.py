"""Reports by site, county and watershed."""

from pyspark.sql import DataFrame, SparkSession

from rillstat.distributed.scratch import create_scratch_dir
from rillstat.operators import areas
from rillstat.operators.colocation import group_colocated_sites
from rillstat.operators.proximity import find_nearest_surface_water
from rillstat.plans.extracts import write_site_sample
from rillstat.queries.cleaning import (
    DATED_RESULTS_SQL,
    MEASUREMENTS_SQL,
    RESULTS_CLEAN_SQL,
    SITES_MASTER_SQL,
    results_clean,
    sites_master,
)
from rillstat.resampling.intervals import summarize_watershed_years


def site_map_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each master site's coordinates, period of record and per-chemical summary statistics for the map."""
    return areas.summarize_sites(
        results_clean(spark, data_dir), sites_master(spark, data_dir)
    )


SITE_MAP_SUMMARY_SQL = f"""
SELECT site_id, chemical, site_name, lat, lon,
    count(result_id) AS n_results,
    count(value_std) AS n_values,
    avg(is_nondetect::INTEGER) AS nd_frac,
    min(sample_date) AS first_date,
    max(sample_date) AS last_date,
    avg(value_std) AS mean_value,
    median(value_std) AS median_value,
    max(value_std) AS max_value
FROM (SELECT *, unnest(['nitrate', 'ortho']) AS chemical FROM ({SITES_MASTER_SQL}))
LEFT JOIN ({RESULTS_CLEAN_SQL}) USING (site_id, chemical)
GROUP BY ALL
"""


def county_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up yearly summaries per county, per state and overall, for drill-down reports."""
    return areas.roll_up_counties(
        results_clean(spark, data_dir), sites_master(spark, data_dir)
    )


COUNTY_ROLLUP_SQL = f"""
SELECT chemical, water_type, sample_year,
    CASE grouping(state_code, county_fips5) WHEN 0 THEN 'county' WHEN 1 THEN 'state' ELSE 'all' END AS area_level,
    state_code, county_fips5,
    count(value_std) AS n,
    count(DISTINCT site_id) AS n_sites,
    avg(is_nondetect::INTEGER) AS nd_frac,
    avg(value_std) AS mean_value,
    median(value_std) AS median_value
FROM ({DATED_RESULTS_SQL})
LEFT JOIN (SELECT *, left(county_fips5, 2) AS state_code FROM ({SITES_MASTER_SQL})) USING (site_id)
GROUP BY chemical, water_type, sample_year, ROLLUP (state_code, county_fips5)
HAVING n > 0
"""


def watershed_top_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five sites by median concentration in each watershed, as candidates for follow-up."""
    return areas.top_sites_by_median(
        results_clean(spark, data_dir), sites_master(spark, data_dir)
    )


WATERSHED_TOP_SITES_SQL = f"""
SELECT chemical, water_type, huc8,
    row_number() OVER (PARTITION BY chemical, water_type, huc8 ORDER BY median_value DESC, site_id)::INTEGER
        AS site_rank,
    site_id, site_name, n, median_value
FROM (
    SELECT chemical, water_type, site_id, count(value_std) AS n, quantile_disc(value_std, 0.5) AS median_value
    FROM ({RESULTS_CLEAN_SQL})
    GROUP BY ALL
)
JOIN ({SITES_MASTER_SQL}) USING (site_id)
WHERE n >= 5 AND huc8 IS NOT NULL
QUALIFY site_rank <= 5
"""


def watershed_annual_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly mean and median per watershed, with site-bootstrap confidence intervals."""
    return summarize_watershed_years(
        results_clean(spark, data_dir), sites_master(spark, data_dir)
    )


def site_cluster_sample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Take a deterministic 10% sample of the sites in each watershed and write their results as an extract."""
    results = results_clean(spark, data_dir)
    sites = sites_master(spark, data_dir)
    return write_site_sample(results, sites, output_dir or create_scratch_dir(spark))


def colocated_site_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group site ids within 100 metres of each other so they are not treated as independent sites."""
    return group_colocated_sites(sites_master(spark, data_dir))


def groundwater_surface_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each groundwater reading to the nearest surface water reading within 10 km and 30 days.

    The pairs indicate where groundwater may feed a stream or lake.
    """
    return find_nearest_surface_water(
        results_clean(spark, data_dir), sites_master(spark, data_dir)
    )


GROUNDWATER_SURFACE_PAIRS_SQL = f"""
WITH readings AS (
    SELECT chemical, water_type, site_id, sample_date, radians(lat) AS phi, radians(lon) AS lam, avg(value_std) AS value
    FROM ({MEASUREMENTS_SQL}) JOIN ({SITES_MASTER_SQL}) USING (site_id)
    WHERE abs(lat) <= 90 AND abs(lon) <= 180 AND (lat <> 0 OR lon <> 0)
    GROUP BY ALL
), candidates AS (
    SELECT g.chemical, g.site_id, g.sample_date,
        s.site_id AS surface_site_id, s.sample_date AS surface_date, s.value AS surface_value,
        round(2 * 6371000 * asin(least(1, sqrt(
            sin((g.phi - s.phi) / 2) ** 2 + cos(g.phi) * cos(s.phi) * sin((g.lam - s.lam) / 2) ** 2
        ))))::INTEGER AS distance_m
    FROM readings g JOIN readings s ON g.chemical = s.chemical AND g.site_id <> s.site_id
    WHERE g.water_type = 'groundwater' AND s.water_type = 'surface_water' AND abs(g.sample_date - s.sample_date) <= 30
)
SELECT chemical, site_id, sample_date, value AS ground_value, surface_site_id, surface_date, surface_value, distance_m
FROM (FROM readings WHERE water_type = 'groundwater')
LEFT JOIN (
    FROM candidates WHERE distance_m <= 10000
    QUALIFY row_number() OVER (
        PARTITION BY chemical, site_id, sample_date
        ORDER BY distance_m, abs(sample_date - surface_date), surface_date, surface_site_id
    ) = 1
) USING (chemical, site_id, sample_date)
"""
