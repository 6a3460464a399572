"""Queries that cast, validate and store the staged tables and publish them as views."""

from pyspark.sql import DataFrame, SparkSession

from rillstat.distributed.scratch import create_scratch_dir
from rillstat.operators import staging, views
from rillstat.plans.warehouse import Warehouse
from rillstat.queries.sql_text import date, null_if_blank, integer, number
from rillstat.schemas import AGG_MONTH, EXPORT_LAYOUTS, RESULTS, SITES, TEST_RESULTS
from rillstat.sources import tables


def load_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the staged sites to the table schema, dropping rows without a site id."""
    return staging.load_rows(tables.read_staged_table(spark, data_dir, SITES), SITES)


TYPED_SITES_SQL = f"""
SELECT {null_if_blank("site_id")} AS site_id, site_name, {number("lat")} AS lat, {number("lon")} AS lon,
    {null_if_blank("huc8")} AS huc8, {null_if_blank("state_fips")} AS state_fips,
    {null_if_blank("county_fips5")} AS county_fips5, {null_if_blank("provider")} AS provider
FROM stg_sites
"""

LOAD_SITES_SQL = f"SELECT * FROM ({TYPED_SITES_SQL}) WHERE site_id IS NOT NULL"


def load_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the staged results to the table schema, dropping rows missing a result id or site id."""
    return staging.load_rows(
        tables.read_staged_table(spark, data_dir, RESULTS), RESULTS
    )


TYPED_RESULTS_SQL = f"""
SELECT {null_if_blank("result_id")} AS result_id, {null_if_blank("site_id")} AS site_id, {date("sample_date")} AS sample_date,
    {null_if_blank("chemical")} AS chemical, {null_if_blank("unit_raw")} AS unit_raw,
    {number("value_raw")} AS value_raw, {number("rl_raw")} AS rl_raw,
    {null_if_blank("detect_condition")} AS detect_condition, {null_if_blank("activity_media")} AS activity_media,
    {null_if_blank("activity_media_sub")} AS activity_media_sub, {null_if_blank("location_type")} AS location_type,
    flag IN ('1', 'true', 't', 'yes', 'y', 'nd', 'nondetect', 'non-detect') AS is_nondetect,
    {number("scrubbed_for_stats")} AS value_for_stats, {null_if_blank("water_type")} AS water_type,
    {number("scrubbed_std")} AS value_std, {null_if_blank("std_unit")} AS std_unit
FROM (
    SELECT *,
        trim(lower(coalesce(is_nondetect, '')), ' ') AS flag,
        lower(value_for_stats).replace('nan', '').replace('na', '') AS scrubbed_for_stats,
        lower(value_std).replace('nan', '').replace('na', '') AS scrubbed_std
    FROM stg_results
)
"""

LOAD_RESULTS_SQL = f"SELECT * FROM ({TYPED_RESULTS_SQL}) WHERE result_id IS NOT NULL AND site_id IS NOT NULL"


def load_agg_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the staged monthly aggregates to the table schema, dropping rows with a null key column."""
    return staging.load_rows(
        tables.read_staged_table(spark, data_dir, AGG_MONTH), AGG_MONTH
    )


TYPED_AGG_MONTH_SQL = f"""
SELECT {null_if_blank("chemical")} AS chemical, {null_if_blank("water_type")} AS water_type, {date("month_start")} AS month_start,
    {integer("n")} AS n, {integer("n_sites")} AS n_sites, {number("nd_frac")} AS nd_frac,
    {number("mean_value")} AS mean_value, {number("median_value")} AS median_value,
    {number("ci_low")} AS ci_low, {number("ci_high")} AS ci_high, {null_if_blank("metric")} AS metric
FROM stg_agg_month
"""

LOAD_AGG_MONTH_SQL = f"""
SELECT * FROM ({TYPED_AGG_MONTH_SQL})
WHERE chemical IS NOT NULL AND water_type IS NOT NULL AND month_start IS NOT NULL AND metric IS NOT NULL
"""


def load_test_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the staged seasonal test results to the table schema, dropping rows with a null key column."""
    return staging.load_rows(
        tables.read_staged_table(spark, data_dir, TEST_RESULTS), TEST_RESULTS
    )


TYPED_TEST_RESULTS_SQL = f"""
SELECT {null_if_blank("chemical")} AS chemical, {null_if_blank("water_type")} AS water_type, {null_if_blank("test_name")} AS test_name,
    {integer("n_a")} AS n_a, {integer("n_b")} AS n_b, {number("effect")} AS effect,
    {number("ci_low")} AS ci_low, {number("ci_high")} AS ci_high, {number("p_value")} AS p_value
FROM stg_test_results
"""

LOAD_TEST_RESULTS_SQL = f"""
SELECT * FROM ({TYPED_TEST_RESULTS_SQL})
WHERE chemical IS NOT NULL AND water_type IS NOT NULL AND test_name IS NOT NULL
"""

# Annotate every staged row of the four tables with its missing required columns, the columns that
# exceed their maximum length, and the number of complete rows with the same key.
CHECKED_ROWS_SQL = f"""
WITH typed AS (
    SELECT 'sites' AS tbl, 'site_id' AS key_name, [site_id] AS key, ['site_id'] AS required, to_json(t) AS fields
    FROM ({TYPED_SITES_SQL}) t
    UNION ALL
    SELECT 'results', 'result_id', [result_id], ['result_id', 'site_id'], to_json(t)
    FROM ({TYPED_RESULTS_SQL}) t
    UNION ALL
    SELECT 'agg_month', 'chemical,water_type,month_start,metric', [chemical, water_type, month_start::VARCHAR, metric],
        ['chemical', 'water_type', 'month_start', 'metric'], to_json(t)
    FROM ({TYPED_AGG_MONTH_SQL}) t
    UNION ALL
    SELECT 'test_results', 'chemical,water_type,test_name', [chemical, water_type, test_name],
        ['chemical', 'water_type', 'test_name'], to_json(t)
    FROM ({TYPED_TEST_RESULTS_SQL}) t
), checked AS (
    SELECT tbl, key_name, key,
        [name FOR name IN required IF (fields ->> name) IS NULL] AS lacking,
        [width.key FOR width IN map_entries(MAP {{
            'site_name': 4000, 'location_type': 400, 'result_id': 200, 'site_id': 200, 'provider': 200,
            'unit_raw': 200, 'detect_condition': 200, 'activity_media': 200, 'activity_media_sub': 200,
            'test_name': 100, 'chemical': 50, 'water_type': 50, 'std_unit': 50, 'huc8': 20, 'metric': 20,
            'state_fips': 10, 'county_fips5': 10
        }}) IF length(fields ->> width.key) > width.value] AS overlong
    FROM typed
)
SELECT *, lacking = [] AS complete, count(*) FILTER (lacking = []) OVER (PARTITION BY tbl, key) AS copies
FROM checked
"""


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged rows that violate each not-null, unique key and length constraint before publishing."""
    return staging.count_violations(tables.read_staged_tables(spark, data_dir))


CHECK_CONSTRAINTS_SQL = f"""
WITH checked_rows AS ({CHECKED_ROWS_SQL})
SELECT tbl, rule_name, column_name, count(*) AS n
FROM (
    SELECT tbl, 'required' AS rule_name, unnest(lacking) AS column_name FROM checked_rows
    UNION ALL
    SELECT tbl, 'too_wide', unnest(overlong) FROM checked_rows WHERE complete
    UNION ALL
    SELECT tbl, 'repeated_key', key_name FROM checked_rows WHERE complete AND copies > 1
)
GROUP BY ALL
"""


def warehouse_refresh_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all four typed tables, quarantining invalid rows, and return staged row counts by outcome."""
    warehouse = Warehouse(spark, output_dir or create_scratch_dir(spark))
    return warehouse.refresh_with_quarantine(tables.read_staged_tables(spark, data_dir))


WAREHOUSE_REFRESH_QUARANTINE_SQL = f"""
SELECT tbl,
    count(complete) AS n_staged,
    count(*) FILTER (NOT complete) AS n_dropped,
    count(*) FILTER (complete AND copies > 1) AS n_repeated,
    count(*) FILTER (complete AND copies = 1 AND overlong <> []) AS n_too_wide,
    count(*) FILTER (complete AND copies = 1 AND overlong = []) AS n
FROM (SELECT unnest(['sites', 'results', 'agg_month', 'test_results']) AS tbl)
LEFT JOIN ({CHECKED_ROWS_SQL}) USING (tbl)
GROUP BY tbl
"""


def results_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ``v_results_enriched``: every loaded result with its site's name, coordinates and area codes."""
    return views.publish_enriched_view(
        load_results(spark, data_dir), load_sites(spark, data_dir)
    )


RESULTS_ENRICHED_SQL = f"""
SELECT {", ".join(EXPORT_LAYOUTS["results_enriched"])}
FROM ({LOAD_RESULTS_SQL}) LEFT JOIN ({LOAD_SITES_SQL}) USING (site_id)
"""


def monthly_summary_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ``v_monthly_summary``: the loaded monthly aggregates in export column order."""
    return views.publish_monthly_view(load_agg_month(spark, data_dir))


MONTHLY_SUMMARY_VIEW_SQL = f"""
SELECT chemical, water_type, month_start, metric, n, n_sites, nd_frac, mean_value, median_value, ci_low, ci_high
FROM ({LOAD_AGG_MONTH_SQL})
"""
