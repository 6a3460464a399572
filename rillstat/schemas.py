"""Schemas for the raw downloads, typed tables and reporting exports."""

from dataclasses import dataclass


@dataclass(frozen=True)
class RawColumn:
    """A string column in a raw download, identified by its column name or its monitoring portal header."""

    name: str
    portal_header: str
    required: bool = False


RAW_RESULT_COLUMNS = (
    RawColumn("result_identifier", "ResultIdentifier", required=True),
    RawColumn("activity_identifier", "ActivityIdentifier"),
    RawColumn(
        "monitoring_location_identifier", "MonitoringLocationIdentifier", required=True
    ),
    RawColumn("activity_start_date", "ActivityStartDate", required=True),
    RawColumn("result_measure_unit_code", "ResultMeasure/MeasureUnitCode"),
    RawColumn("result_measure_value", "ResultMeasureValue", required=True),
    RawColumn(
        "detection_limit_measure_value",
        "DetectionQuantitationLimitMeasure/MeasureValue",
        required=True,
    ),
    RawColumn("result_detection_condition_text", "ResultDetectionConditionText"),
    RawColumn("activity_media_name", "ActivityMediaName"),
    RawColumn("activity_media_subdivision_name", "ActivityMediaSubdivisionName"),
    RawColumn("monitoring_location_type_name", "MonitoringLocationTypeName"),
    RawColumn("result_comment_text", "ResultCommentText"),
)

RAW_SITE_COLUMNS = (
    RawColumn(
        "monitoring_location_identifier", "MonitoringLocationIdentifier", required=True
    ),
    RawColumn("monitoring_location_name", "MonitoringLocationName"),
    RawColumn("latitude_measure", "LatitudeMeasure", required=True),
    RawColumn("longitude_measure", "LongitudeMeasure", required=True),
    RawColumn("huc_eight_digit_code", "HUCEightDigitCode"),
    RawColumn("state_code", "StateCode", required=True),
    RawColumn("county_code", "CountyCode", required=True),
    RawColumn("provider_name", "ProviderName"),
)

RESULT_FEED_SCHEMA = ", ".join(
    [*(f"{c.name} string" for c in RAW_RESULT_COLUMNS), "received_at timestamp_ntz"]
)
SITE_LIST_SCHEMA = ", ".join(
    ["line_no bigint", *(f"{c.name} string" for c in RAW_SITE_COLUMNS)]
)
EXPORT_LINE_SCHEMA = (
    "line_id bigint, file_name string, layout string, sep_name string, line_text string"
)


@dataclass(frozen=True)
class TypedColumn:
    """A typed table column and the rules for parsing its staged string values.

    ``width`` is the maximum length in code points, ``keep_blank`` preserves blank strings, and
    ``scrub_na`` removes "nan" and "na" substrings before the value is parsed as a number.
    """

    name: str
    data_type: str
    width: int | None = None
    required: bool = False
    keep_blank: bool = False
    scrub_na: bool = False


@dataclass(frozen=True)
class TypedTable:
    """A warehouse table with a primary key; its staged file has the same columns in the same order."""

    name: str
    key: tuple[str, ...]
    columns: tuple[TypedColumn, ...]

    @property
    def names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def schema(self) -> str:
        return ", ".join(f"{column.name} {column.data_type}" for column in self.columns)

    @property
    def staged_schema(self) -> str:
        return ", ".join(f"{name} string" for name in self.names)


SITES = TypedTable(
    "sites",
    key=("site_id",),
    columns=(
        TypedColumn("site_id", "string", 200, required=True),
        TypedColumn("site_name", "string", 4000, keep_blank=True),
        TypedColumn("lat", "double"),
        TypedColumn("lon", "double"),
        TypedColumn("huc8", "string", 20),
        TypedColumn("state_fips", "string", 10),
        TypedColumn("county_fips5", "string", 10),
        TypedColumn("provider", "string", 200),
    ),
)

RESULTS = TypedTable(
    "results",
    key=("result_id",),
    columns=(
        TypedColumn("result_id", "string", 200, required=True),
        TypedColumn("site_id", "string", 200, required=True),
        TypedColumn("sample_date", "date"),
        TypedColumn("chemical", "string", 50),
        TypedColumn("unit_raw", "string", 200),
        TypedColumn("value_raw", "double"),
        TypedColumn("rl_raw", "double"),
        TypedColumn("detect_condition", "string", 200),
        TypedColumn("activity_media", "string", 200),
        TypedColumn("activity_media_sub", "string", 200),
        TypedColumn("location_type", "string", 400),
        TypedColumn("is_nondetect", "boolean"),
        TypedColumn("value_for_stats", "double", scrub_na=True),
        TypedColumn("water_type", "string", 50),
        TypedColumn("value_std", "double", scrub_na=True),
        TypedColumn("std_unit", "string", 50),
    ),
)

AGG_MONTH = TypedTable(
    "agg_month",
    key=("chemical", "water_type", "month_start", "metric"),
    columns=(
        TypedColumn("chemical", "string", 50, required=True),
        TypedColumn("water_type", "string", 50, required=True),
        TypedColumn("month_start", "date", required=True),
        TypedColumn("n", "int"),
        TypedColumn("n_sites", "int"),
        TypedColumn("nd_frac", "double"),
        TypedColumn("mean_value", "double"),
        TypedColumn("median_value", "double"),
        TypedColumn("ci_low", "double"),
        TypedColumn("ci_high", "double"),
        TypedColumn("metric", "string", 20, required=True),
    ),
)

TEST_RESULTS = TypedTable(
    "test_results",
    key=("chemical", "water_type", "test_name"),
    columns=(
        TypedColumn("chemical", "string", 50, required=True),
        TypedColumn("water_type", "string", 50, required=True),
        TypedColumn("test_name", "string", 100, required=True),
        TypedColumn("n_a", "int"),
        TypedColumn("n_b", "int"),
        TypedColumn("effect", "double"),
        TypedColumn("ci_low", "double"),
        TypedColumn("ci_high", "double"),
        TypedColumn("p_value", "double"),
    ),
)

TYPED_TABLES = (SITES, RESULTS, AGG_MONTH, TEST_RESULTS)

# Export files have no header, so fields are mapped to these column names by position.
EXPORT_LAYOUTS = {
    "results_enriched": [
        "result_id",
        "site_id",
        "site_name",
        "lat",
        "lon",
        "huc8",
        "state_fips",
        "county_fips5",
        "provider",
        "sample_date",
        "chemical",
        "water_type",
        "location_type",
        "activity_media",
        "activity_media_sub",
        "is_nondetect",
        "value_for_stats",
        "value_std",
        "std_unit",
        "rl_raw",
        "detect_condition",
    ],
    "monthly_summary": [
        "chemical",
        "water_type",
        "month_start",
        "metric",
        "n",
        "n_sites",
        "nd_frac",
        "mean_value",
        "median_value",
        "ci_low",
        "ci_high",
    ],
    "test_results": TEST_RESULTS.names,
}

# Grouping keys shared across reports.
WATER_KEYS = ("chemical", "water_type")
MONTH_KEYS = (*WATER_KEYS, "month_start")
WATERSHED_KEYS = (*WATER_KEYS, "huc8")
SERIES_KEYS = ("site_id", "chemical")
