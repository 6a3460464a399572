"""Data quality checks on the typed staged results, before key constraints are enforced."""

from pyspark.sql import DataFrame, SparkSession

from rillstat.distributed.scratch import create_scratch_dir
from rillstat.operators import quality, staging
from rillstat.operators.reconciliation import reconcile_summary
from rillstat.plans.quality import write_quality_reports
from rillstat.queries.warehouse import (
    LOAD_AGG_MONTH_SQL,
    LOAD_RESULTS_SQL,
    LOAD_SITES_SQL,
    LOAD_TEST_RESULTS_SQL,
    load_agg_month,
    load_results,
    load_sites,
)
from rillstat.schemas import RESULTS
from rillstat.sources import tables


def orphan_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loaded results whose site is not in the site table, for follow-up with the data provider."""
    return quality.orphans(load_results(spark, data_dir), load_sites(spark, data_dir))


ORPHAN_RESULTS_SQL = f"SELECT * FROM ({LOAD_RESULTS_SQL}) WHERE site_id NOT IN (SELECT site_id FROM ({LOAD_SITES_SQL}))"


def orphan_site_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a known site for each orphan site id by matching on letters and digits only, ignoring case."""
    return quality.match_orphans(
        load_results(spark, data_dir), load_sites(spark, data_dir)
    )


ORPHAN_SITE_MATCHES_SQL = rf"""
SELECT orphan.site_id, n,
    count(DISTINCT listed.site_id) AS n_candidates,
    if(n_candidates = 1, min(listed.site_id), NULL) AS suggested_id
FROM (SELECT site_id, count(*) AS n FROM ({ORPHAN_RESULTS_SQL}) GROUP BY ALL) orphan
LEFT JOIN ({LOAD_SITES_SQL}) listed
    ON regexp_extract_all(lower(orphan.site_id), '[\pL\pN]') = regexp_extract_all(lower(listed.site_id), '[\pL\pN]')
    AND regexp_matches(listed.site_id, '[\pL\pN]')
GROUP BY orphan.site_id, n
"""


def qa_top_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 orphan site ids with the most results."""
    return quality.top_orphans(
        load_results(spark, data_dir), load_sites(spark, data_dir)
    )


QA_TOP_ORPHANS_SQL = f"""
SELECT site_id, count(*) AS n FROM ({ORPHAN_RESULTS_SQL}) GROUP BY ALL ORDER BY n DESC, site_id LIMIT 50
"""


def qa_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate result ids with their row counts."""
    return staging.find_duplicate_keys(load_results(spark, data_dir), RESULTS)


QA_DUPLICATE_KEYS_SQL = f"SELECT result_id, count(*) AS n FROM ({LOAD_RESULTS_SQL}) GROUP BY ALL HAVING n > 1"


def qa_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last sample dates and the result count."""
    return quality.date_range(load_results(spark, data_dir))


QA_DATE_RANGE_SQL = f"""
SELECT min(sample_date) AS min_date, max(sample_date) AS max_date, count(*) AS n_results FROM ({LOAD_RESULTS_SQL})
"""


def qa_unit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count results per chemical and standard unit to detect mixed units."""
    return quality.unit_counts(load_results(spark, data_dir))


QA_UNIT_COUNTS_SQL = (
    f"SELECT chemical, std_unit, count(*) AS n FROM ({LOAD_RESULTS_SQL}) GROUP BY ALL"
)


def qa_nondetect_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the non-detect fraction per chemical and water type."""
    return quality.nondetect_rate(load_results(spark, data_dir))


QA_NONDETECT_RATE_SQL = f"""
SELECT chemical, water_type, count(*) FILTER (is_nondetect) / count(*) AS nd_frac_calc, count(*) AS n
FROM ({LOAD_RESULTS_SQL})
GROUP BY ALL
"""


def qa_nondetect_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count detects and non-detects per chemical."""
    return quality.nondetect_counts(load_results(spark, data_dir))


QA_NONDETECT_COUNTS_SQL = f"SELECT chemical, is_nondetect, count(*) AS n FROM ({LOAD_RESULTS_SQL}) GROUP BY ALL"


def qa_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all six quality reports and return each report's row count and the number of results it covers."""
    results = load_results(spark, data_dir)
    sites = load_sites(spark, data_dir)
    return write_quality_reports(
        results, sites, output_dir or create_scratch_dir(spark)
    )


QA_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS report_name, count(*) AS n_rows, coalesce(sum({column}), 0)::BIGINT AS n_results FROM ({sql})"
    for name, column, sql in (
        ("qa_top_orphans", "n", QA_TOP_ORPHANS_SQL),
        ("qa_duplicate_keys", "n", QA_DUPLICATE_KEYS_SQL),
        ("qa_date_range", "n_results", QA_DATE_RANGE_SQL),
        ("qa_unit_counts", "n", QA_UNIT_COUNTS_SQL),
        ("qa_nondetect_rate", "n", QA_NONDETECT_RATE_SQL),
        ("qa_nondetect_counts", "n", QA_NONDETECT_COUNTS_SQL),
    )
)


def staged_rule_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loaded results whose non-detect flag, water type, values or unit do not match our derivation rules."""
    return quality.rule_mismatches(load_results(spark, data_dir))


STAGED_RULE_MISMATCHES_SQL = f"""
WITH expected AS (
    SELECT *,
        coalesce(lower(detect_condition) LIKE '%not detected%', false) AS flag,
        if(flag AND rl_raw IS NOT NULL, rl_raw / 2, value_raw) AS for_stats,
        lower(concat_ws('|', activity_media_sub, location_type, activity_media)) AS description,
        CASE
            WHEN regexp_matches(description, 'ground|well|spring|aquifer') THEN 'groundwater'
            WHEN regexp_matches(description, 'surface|stream|river|lake|reservoir|wetland|estuar') THEN 'surface_water'
        END AS water,
        replace(lower(unit_raw), ' ', '') AS unit_key,
        for_stats / CASE chemical
            WHEN 'nitrate' THEN CASE WHEN unit_key LIKE '%asno3%' THEN 4.4268 WHEN unit_key LIKE '%asn%' THEN 1 END
            WHEN 'ortho' THEN CASE WHEN unit_key LIKE '%aspo4%' THEN 3.066 WHEN unit_key LIKE '%asp%' THEN 1 END
        END AS standard,
        CASE chemical WHEN 'nitrate' THEN 'mg/L as N' WHEN 'ortho' THEN 'mg/L as P' END AS unit
    FROM ({LOAD_RESULTS_SQL})
)
SELECT result_id, site_id, chemical,
    concat_ws(',',
        if(flag <> is_nondetect, 'is_nondetect', NULL),
        if(for_stats IS NOT DISTINCT FROM value_for_stats OR abs(for_stats - value_for_stats) <= abs(for_stats) / 1e5,
            NULL, 'value_for_stats'),
        if(water IS DISTINCT FROM water_type, 'water_type', NULL),
        if(standard IS NOT DISTINCT FROM value_std OR abs(standard - value_std) <= abs(standard) / 1e5,
            NULL, 'value_std'),
        if(unit IS DISTINCT FROM std_unit, 'std_unit', NULL)
    ) AS differing_columns
FROM expected
WHERE differing_columns <> ''
"""


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows loaded from each staged table, for reconciliation with the source row counts."""
    staged = tables.read_staged_tables(spark, data_dir)
    return quality.row_counts(
        {table.name: staging.load_rows(df, table) for table, df in staged.items()}
    )


TABLE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS tbl, count(*) AS n FROM ({sql})"
    for name, sql in (
        ("sites", LOAD_SITES_SQL),
        ("results", LOAD_RESULTS_SQL),
        ("agg_month", LOAD_AGG_MONTH_SQL),
        ("test_results", LOAD_TEST_RESULTS_SQL),
    )
)


def summary_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the loaded monthly summary with the loaded results, since the load does not cross-check them."""
    return reconcile_summary(
        load_results(spark, data_dir), load_agg_month(spark, data_dir)
    )


SUMMARY_RECONCILIATION_SQL = f"""
WITH computed AS (
    SELECT chemical, water_type, date_trunc('month', sample_date)::DATE AS month_start, metric,
        count(value_std) AS n, count(DISTINCT site_id) AS n_sites, avg(is_nondetect::INTEGER) AS nd_frac,
        if(metric = 'mean', avg(value_std), median(value_std)) AS value
    FROM (SELECT *, unnest(['mean', 'median']) AS metric FROM ({LOAD_RESULTS_SQL}))
    WHERE chemical IS NOT NULL AND water_type IS NOT NULL AND sample_date IS NOT NULL
    GROUP BY 1, 2, 3, 4
    HAVING n > 0
), stated AS (
    SELECT chemical, water_type, month_start, metric, count(*) AS copies, min(n) AS n, min(n_sites) AS n_sites,
        min(nd_frac) AS nd_frac, min(if(metric = 'median', median_value, mean_value)) AS value
    FROM ({LOAD_AGG_MONTH_SQL})
    GROUP BY 1, 2, 3, 4
), compared AS (
    SELECT chemical, water_type, month_start, metric, coalesce(copies, 0) AS n_stated,
        if(copies = 1, s.value, NULL) AS stated_value, c.value AS computed_value,
        [name FOR name IN [
            if(s.n = c.n, NULL, 'n'),
            if(s.n_sites = c.n_sites, NULL, 'n_sites'),
            if(abs(s.nd_frac - c.nd_frac) <= 1e-9 + 1e-6 * c.nd_frac, NULL, 'nd_frac'),
            if(abs(s.value - c.value) <= 1e-9 + 1e-6 * abs(c.value), NULL, 'value')
        ] IF name IS NOT NULL AND copies = 1 AND c.n IS NOT NULL] AS differing
    FROM stated s FULL JOIN computed c USING (chemical, water_type, month_start, metric)
)
SELECT * EXCLUDE (differing),
    CASE
        WHEN n_stated > 1 THEN 'repeated'
        WHEN n_stated = 0 THEN 'unstated'
        WHEN computed_value IS NULL THEN 'unsupported'
        WHEN differing <> [] THEN 'differs'
        ELSE 'agrees'
    END AS status,
    differing
FROM compared
"""
