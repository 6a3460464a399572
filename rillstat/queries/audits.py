"""Data quality reports on the raw downloads and the effects of cleaning."""

from pyspark.sql import DataFrame, SparkSession

from rillstat.distributed.scratch import create_scratch_dir
from rillstat.operators import arrivals, audits
from rillstat.operators.cleaning import clean_results
from rillstat.operators.sites import find_conflicting_attributes, find_location_problems
from rillstat.plans.extracts import quarantine_dropped_results
from rillstat.queries.cleaning import (
    CLASSIFIED_RESULTS_SQL,
    INTERPRETED_RESULTS_SQL,
    RESULTS_CLEAN_SQL,
    SITE_RECORDS_SQL,
    SITES_MASTER_SQL,
    landed_results,
    results_clean,
    sites_master,
)
from rillstat.schemas import RESULTS
from rillstat.sources import tables


def cleaning_funnel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the raw results dropped by each rule and those usable for statistics, and quarantine the dropped rows."""
    return quarantine_dropped_results(
        landed_results(spark, data_dir), output_dir or create_scratch_dir(spark)
    )


CLEANING_FUNNEL_SQL = f"""
WITH judged AS (
    SELECT chemical,
        CASE
            WHEN result_id IS NULL OR site_id IS NULL THEN 'missing_id'
            WHEN water_type IS NULL THEN 'unknown_water'
            WHEN basis = 'compound' THEN 'compound_basis'
            WHEN sample_date IS NULL THEN 'kept_undated'
            WHEN value_std IS NULL THEN 'kept_no_value'
            ELSE 'kept_usable'
        END AS fate
    FROM ({INTERPRETED_RESULTS_SQL})
)
SELECT chemical, fate, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY chemical) AS row_share
FROM judged
GROUP BY chemical, fate
"""


def parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw dates, values and limits that fail to parse and silently become null."""
    return audits.count_unparseable_values(landed_results(spark, data_dir))


PARSE_FAILURES_SQL = f"""
WITH results AS ({INTERPRETED_RESULTS_SQL})
SELECT chemical, column_name, raw_text, count(*) AS n
FROM (
    SELECT chemical, 'activity_start_date' AS column_name, activity_start_date AS raw_text
    FROM results WHERE sample_date IS NULL
    UNION ALL
    SELECT chemical, 'result_measure_value', result_measure_value FROM results WHERE value_raw IS NULL
    UNION ALL
    SELECT chemical, 'detection_limit_measure_value', detection_limit_measure_value FROM results WHERE rl_raw IS NULL
)
WHERE raw_text IS NOT NULL
GROUP BY ALL
"""


def unit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each reported unit, how it is interpreted and whether it is incorrectly treated as mg/L."""
    return audits.summarize_units(landed_results(spark, data_dir))


UNIT_AUDIT_SQL = f"""
SELECT chemical, unit_key, basis,
    count(*) AS n,
    count(DISTINCT site_id) AS n_sites,
    count(DISTINCT unit_raw) AS n_spellings,
    median(value_for_stats) AS median_value,
    basis <> 'none' AND unit_key NOT IN ('mg/lasn', 'mg/lasno3', 'mg/lasp', 'mg/laspo4') AS suspect
FROM ({CLASSIFIED_RESULTS_SQL})
GROUP BY chemical, unit_key, basis
"""


def alternate_basis_twins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether results dropped as NO3 or PO4 duplicates have a matching elemental-basis result."""
    return audits.match_compound_to_elemental(landed_results(spark, data_dir))


ALTERNATE_BASIS_TWINS_SQL = f"""
WITH trips AS (
    SELECT chemical, site_id, activity_identifier, basis, count(*) AS n, avg(value_std) AS mean
    FROM ({CLASSIFIED_RESULTS_SQL})
    WHERE value_std IS NOT NULL
    GROUP BY ALL
)
SELECT chemical, site_id, activity_identifier,
    compound.n AS n_compound, compound.mean AS compound_mean,
    coalesce(elemental.n, 0) AS n_elemental, elemental.mean AS elemental_mean,
    elemental.n IS NULL AS lost
FROM (FROM trips WHERE basis = 'compound') compound
LEFT JOIN (FROM trips WHERE basis = 'elemental') elemental USING (chemical, site_id, activity_identifier)
"""


def site_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report conflicting attributes among duplicate site records, and the value kept in the site table."""
    return find_conflicting_attributes(tables.read_site_lists(spark, data_dir))


SITE_CONFLICTS_SQL = f"""
SELECT site_id, column_name,
    count(*) AS n_records,
    count(DISTINCT spelling) AS n_values,
    max(spelling) FILTER (record_no = 1) AS kept_value
FROM ({SITE_RECORDS_SQL}) UNPIVOT INCLUDE NULLS (spelling FOR column_name IN (
    monitoring_location_name, latitude_measure, longitude_measure, huc_eight_digit_code,
    state_code, county_code, provider_name
))
GROUP BY site_id, column_name
HAVING n_values > 1
"""


def site_location_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """List sites with missing or malformed coordinates, watershed or county codes, for follow-up with the provider."""
    return find_location_problems(sites_master(spark, data_dir))


SITE_LOCATION_PROBLEMS_SQL = f"""
WITH sites AS ({SITES_MASTER_SQL})
SELECT site_id, problem, lat, lon, huc8, county_fips5, provider
FROM (
    SELECT *, 'no_position' AS problem FROM sites
    WHERE lat IS NULL OR lon IS NULL OR abs(lat) > 90 OR abs(lon) > 180 OR (lat = 0 AND lon = 0)
    UNION ALL
    SELECT *, 'no_watershed' FROM sites WHERE huc8 IS NULL
    UNION ALL
    SELECT *, 'malformed_watershed' FROM sites WHERE NOT regexp_full_match(huc8, '[0-9]{{8}}')
    UNION ALL
    SELECT *, 'malformed_county' FROM sites
    WHERE NOT regexp_full_match(county_fips5, '[0-9]{{5}}') OR county_fips5 LIKE '00%' OR county_fips5 LIKE '%000'
)
"""


def water_type_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List sites that have both groundwater and surface water results."""
    return audits.find_mixed_water_sites(
        results_clean(spark, data_dir), sites_master(spark, data_dir)
    )


WATER_TYPE_CONFLICTS_SQL = f"""
SELECT site_id, site_name,
    count(*) FILTER (water_type = 'groundwater') AS n_groundwater,
    count(*) FILTER (water_type = 'surface_water') AS n_surface_water,
    if(n_groundwater >= n_surface_water, 'groundwater', 'surface_water') AS main_type
FROM ({RESULTS_CLEAN_SQL}) LEFT JOIN ({SITES_MASTER_SQL}) USING (site_id)
GROUP BY site_id, site_name
HAVING count(DISTINCT water_type) = 2
"""


def reporting_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize arrival delays per month, to show when a monthly summary can be considered final."""
    return arrivals.summarize_arrival_delays(
        clean_results(landed_results(spark, data_dir), "received_at")
    )


REPORTING_DELAYS_SQL = f"""
SELECT chemical, date_trunc('month', sample_date)::DATE AS month_start,
    count(*) AS n,
    count(*) FILTER (delay <= 30) / count(*) AS within_30_days,
    count(*) FILTER (delay <= 90) / count(*) AS within_90_days,
    count(*) FILTER (delay <= 365) / count(*) AS within_365_days,
    max(delay)::INTEGER AS max_delay_days
FROM (SELECT *, received_at::DATE - sample_date AS delay FROM ({CLASSIFIED_RESULTS_SQL}))
WHERE basis <> 'compound' AND sample_date IS NOT NULL
GROUP BY ALL
"""


def result_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """List results redelivered with different content and the columns that changed, ignoring unchanged resends."""
    return arrivals.find_corrected_results(
        clean_results(landed_results(spark, data_dir), "received_at")
    )


RESULT_CORRECTIONS_SQL = f"""
SELECT result_id,
    count(*) AS n_rows,
    min(received_at)::DATE AS first_received,
    max(received_at)::DATE AS last_received,
    concat_ws(',', {", ".join(f"if(count(DISTINCT [{name}]) > 1, '{name}', NULL)" for name in RESULTS.names)})
        AS changed_columns
FROM ({CLASSIFIED_RESULTS_SQL})
WHERE basis <> 'compound'
GROUP BY result_id
HAVING changed_columns <> ''
"""
