"""Build the site table and the fact table from the raw downloads."""

from pyspark.sql import DataFrame, SparkSession

from rillstat.operators.cleaning import classify_results, clean_results, land_results
from rillstat.operators.sites import deduplicate_sites
from rillstat.queries.sql_text import date, number, present
from rillstat.schemas import RAW_RESULT_COLUMNS, RAW_SITE_COLUMNS, RESULTS
from rillstat.sources import tables


def landed_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both result downloads into one table of raw text, replacing missing-value tokens with null."""
    return land_results(tables.read_result_downloads(spark, data_dir))


LANDED_RESULTS_SQL = f"""
SELECT chemical, {", ".join(f"{present(c.name)} AS {c.name}" for c in RAW_RESULT_COLUMNS)}, received_at
FROM (
    SELECT 'nitrate' AS chemical, * FROM nitrate_results
    UNION ALL BY NAME
    SELECT 'ortho' AS chemical, * FROM ortho_results
)
"""

INTERPRETED_RESULTS_SQL = f"""
WITH typed AS (
    SELECT *,
        result_identifier AS result_id,
        monitoring_location_identifier AS site_id,
        {date("activity_start_date")} AS sample_date,
        result_measure_unit_code AS unit_raw,
        {number("result_measure_value")} AS value_raw,
        {number("detection_limit_measure_value")} AS rl_raw,
        result_detection_condition_text AS detect_condition,
        activity_media_name AS activity_media,
        activity_media_subdivision_name AS activity_media_sub,
        monitoring_location_type_name AS location_type
    FROM ({LANDED_RESULTS_SQL})
), prepared AS (
    SELECT *,
        coalesce(lower(detect_condition) LIKE '%not detected%', false) AS is_nondetect,
        lower(concat_ws('|', activity_media_sub, location_type, activity_media)) AS description,
        replace(lower(coalesce(unit_raw, '')), ' ', '') AS unit_key
    FROM typed
), ruled AS (
    SELECT *,
        CASE WHEN is_nondetect AND rl_raw IS NOT NULL THEN rl_raw / 2 ELSE value_raw END AS value_for_stats,
        CASE
            WHEN regexp_matches(description, 'ground|well|spring|aquifer') THEN 'groundwater'
            WHEN regexp_matches(description, 'surface|stream|river|lake|reservoir|wetland|estuar') THEN 'surface_water'
        END AS water_type,
        CASE
            WHEN contains(unit_key, if(chemical = 'nitrate', 'asno3', 'aspo4')) THEN 'compound'
            WHEN contains(unit_key, if(chemical = 'nitrate', 'asn', 'asp')) THEN 'elemental'
            ELSE 'none'
        END AS basis,
        if(chemical = 'nitrate', 'mg/L as N', 'mg/L as P') AS std_unit
    FROM prepared
)
SELECT *,
    CASE basis
        WHEN 'elemental' THEN value_for_stats
        WHEN 'compound' THEN value_for_stats / if(chemical = 'nitrate', 4.4268, 3.066)::DOUBLE
    END AS value_std
FROM ruled
"""

CLASSIFIED_RESULTS_SQL = f"""
SELECT * FROM ({INTERPRETED_RESULTS_SQL})
WHERE result_id IS NOT NULL AND site_id IS NOT NULL AND water_type IS NOT NULL
"""


def results_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table: typed results with non-detects substituted, a water type and a standard unit."""
    return clean_results(landed_results(spark, data_dir))


RESULTS_CLEAN_SQL = f"SELECT {', '.join(RESULTS.names)} FROM ({CLASSIFIED_RESULTS_SQL}) WHERE basis <> 'compound'"

DATED_RESULTS_SQL = f"""
SELECT *,
    date_trunc('month', sample_date)::DATE AS month_start,
    year(sample_date)::INTEGER AS sample_year,
    CASE
        WHEN month(sample_date) IN (6, 7, 8) THEN 'summer'
        WHEN month(sample_date) IN (12, 1, 2) THEN 'winter'
        ELSE 'other'
    END AS season
FROM ({RESULTS_CLEAN_SQL})
WHERE sample_date IS NOT NULL
"""

MEASUREMENTS_SQL = f"SELECT * FROM ({DATED_RESULTS_SQL}) WHERE value_std IS NOT NULL"


def nitrate_results_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the nitrate rows of the fact table, for reports that only need the nitrate download."""
    return clean_results(
        land_results(tables.read_result_downloads(spark, data_dir, "nitrate"))
    )


def standardize_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert all classified results to mass of N or P, including NO3 and PO4 results excluded from the fact table."""
    return classify_results(landed_results(spark, data_dir)).select(
        *("result_id", "site_id", "sample_date", "chemical", "water_type"),
        *("unit_raw", "value_for_stats", "basis", "value_std", "std_unit"),
    )


STANDARDIZE_UNITS_SQL = f"""
SELECT result_id, site_id, sample_date, chemical, water_type, unit_raw, value_for_stats, basis, value_std, std_unit
FROM ({CLASSIFIED_RESULTS_SQL})
"""


def sites_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate both site lists into one row per site, with numeric coordinates and a county code."""
    return deduplicate_sites(tables.read_site_lists(spark, data_dir))


SITE_RECORDS_SQL = f"""
SELECT monitoring_location_identifier AS site_id, *,
    row_number() OVER (PARTITION BY monitoring_location_identifier ORDER BY list_no, line_no) AS record_no
FROM (
    SELECT list_no, line_no, {", ".join(f"{present(c.name)} AS {c.name}" for c in RAW_SITE_COLUMNS)}
    FROM (SELECT 1 AS list_no, * FROM nitrate_sites UNION ALL BY NAME SELECT 2 AS list_no, * FROM ortho_sites)
)
WHERE monitoring_location_identifier IS NOT NULL
"""

SITES_MASTER_SQL = f"""
SELECT site_id,
    monitoring_location_name AS site_name,
    {number("latitude_measure")} AS lat,
    {number("longitude_measure")} AS lon,
    huc_eight_digit_code AS huc8,
    state_code AS state_fips,
    concat(
        repeat('0', 2 - length(coalesce(state_code, ''))), state_code,
        repeat('0', 3 - length(coalesce(county_code, ''))), county_code
    ) AS county_fips5,
    provider_name AS provider
FROM ({SITE_RECORDS_SQL})
WHERE record_no = 1
"""
