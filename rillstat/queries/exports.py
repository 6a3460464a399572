"""Parse headerless export lines into named columns, repairing or rejecting malformed lines."""

from pyspark.sql import DataFrame, SparkSession

from rillstat.operators import exports
from rillstat.schemas import EXPORT_LAYOUTS
from rillstat.sources import tables

INSPECTED_LINES_SQL = r"""
WITH marked AS (
    SELECT *,
        if(sep_name = 'tab', chr(9), ',') AS sep,
        sep || '(?:"((?:[^"]|"")*)(?:"|$))?([^' || sep || ']*)' AS field
    FROM export_lines
), split AS (
    SELECT line_id, file_name, layout, sep_name,
        [
            concat(replace(parts[1], '""', '"'), parts[2])
            FOR parts IN list_zip(
                regexp_extract_all(sep || line_text, field, 1), regexp_extract_all(sep || line_text, field, 2)
            )
        ] AS found,
        CASE layout WHEN 'results_enriched' THEN 21 WHEN 'monthly_summary' THEN 11 WHEN 'test_results' THEN 9 END
            AS n_expected
    FROM marked
)
SELECT *,
    len(found)::INTEGER AS n_fields,
    CASE
        WHEN regexp_full_match(array_to_string(found, ''), '[\t-\r\x{85}\p{Z}]*') THEN 'blank'
        WHEN n_fields = n_expected THEN 'intact'
        WHEN n_fields > n_expected AND layout = 'results_enriched' THEN 'repaired'
        ELSE 'rejected'
    END AS outcome,
    if(outcome = 'repaired', found[:2] || [array_to_string(found[3:-19], ',')] || found[-18:], found) AS fields
FROM split
"""

_COLUMNS_SQL = {
    layout: ", ".join(f"fields[{i}] AS {name}" for i, name in enumerate(names, start=1))
    for layout, names in EXPORT_LAYOUTS.items()
}

_NAMED_ROWS_SQL = {layout: f"""
    SELECT line_id, file_name, {columns}
    FROM ({INSPECTED_LINES_SQL})
    WHERE layout = '{layout}' AND outcome IN ('intact', 'repaired')
    """ for layout, columns in _COLUMNS_SQL.items()}


def _load_inspected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.inspect_lines(tables.export_lines(spark, data_dir))


def export_repair_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse result export lines into 21 columns, rejoining site names that were split by a delimiter."""
    return exports.named_rows(
        _load_inspected_lines(spark, data_dir),
        "results_enriched",
        "line_id",
        "file_name",
    )


EXPORT_REPAIR_ENRICHED_SQL = _NAMED_ROWS_SQL["results_enriched"]


def export_header_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse monthly summary export lines into 11 string columns."""
    return exports.named_rows(
        _load_inspected_lines(spark, data_dir),
        "monthly_summary",
        "line_id",
        "file_name",
    )


EXPORT_HEADER_MONTHLY_SQL = _NAMED_ROWS_SQL["monthly_summary"]


def export_header_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse seasonal test export lines into 9 string columns."""
    return exports.named_rows(
        _load_inspected_lines(spark, data_dir), "test_results", "line_id", "file_name"
    )


EXPORT_HEADER_TESTS_SQL = _NAMED_ROWS_SQL["test_results"]


def export_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return export lines that have the wrong field count and cannot be repaired."""
    return exports.rejected_lines(_load_inspected_lines(spark, data_dir))


EXPORT_REJECTS_SQL = f"""
SELECT line_id, file_name, layout, n_fields, n_expected, found[:6] AS first_fields
FROM ({INSPECTED_LINES_SQL})
WHERE outcome = 'rejected'
"""


def export_misaligned_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows corrupted by the site-name repair because the unescaped delimiter was in a later field."""
    return exports.misaligned_rows(_load_inspected_lines(spark, data_dir))


EXPORT_MISALIGNED_ROWS_SQL = f"""
SELECT line_id, file_name, n_fields, fields[1] AS result_id, fields[3] AS site_name, fields[11] AS chemical
FROM ({INSPECTED_LINES_SQL})
WHERE outcome = 'repaired' AND fields[11] NOT IN ('nitrate', 'ortho')
"""


def export_realigned_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair and return the misaligned rows whose unescaped delimiter was in the location type."""
    return exports.realigned_rows(_load_inspected_lines(spark, data_dir))


EXPORT_REALIGNED_ROWS_SQL = f"""
WITH anchored AS (
    SELECT *, list_min([i FOR i IN range(11, n_fields - 10) IF found[i] IN ('nitrate', 'ortho')]) AS anchor
    FROM ({INSPECTED_LINES_SQL})
    WHERE outcome = 'repaired' AND fields[11] NOT IN ('nitrate', 'ortho')
)
SELECT line_id, file_name, {_COLUMNS_SQL["results_enriched"]}
FROM (
    SELECT line_id, file_name,
        found[:2] || [array_to_string(found[3:anchor - 8], ',')] || found[anchor - 7:anchor + 1]
            || [array_to_string(found[anchor + 2:-9], ',')] || found[-8:] AS fields
    FROM anchored
    WHERE anchor IS NOT NULL AND lower(found[-6]) IN ('0', '1', 'false', 'true')
)
"""
