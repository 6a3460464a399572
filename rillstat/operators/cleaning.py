"""Transform raw result downloads into the cleaned fact table.

Every step is a projection or a filter, so cleaning needs no shuffle and works on streams as is.
"""

from collections.abc import Mapping
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    isnotnull,
    isnull,
    lit,
    log,
    lower,
    trim,
    try_to_date,
    year,
)

from rillstat.distributed.filters import filter_without_pushdown
from rillstat.distributed.joins import union_by_name
from rillstat.functions import chemistry
from rillstat.functions.parsing import missing_to_null, parse_date, parse_number
from rillstat.functions.periods import month_start
from rillstat.schemas import RAW_RESULT_COLUMNS, RESULTS

# Fact table columns copied unchanged from a raw column.
_TEXT_SOURCES = {
    "result_id": "result_identifier",
    "site_id": "monitoring_location_identifier",
    "unit_raw": "result_measure_unit_code",
    "detect_condition": "result_detection_condition_text",
    "activity_media": "activity_media_name",
    "activity_media_sub": "activity_media_subdivision_name",
    "location_type": "monitoring_location_type_name",
}

# Fact table columns parsed from a raw column.
PARSED_SOURCES = {
    "sample_date": ("activity_start_date", parse_date),
    "value_raw": ("result_measure_value", parse_number),
    "rl_raw": ("detection_limit_measure_value", parse_number),
}


def land_results(downloads: Mapping[str, DataFrame]) -> DataFrame:
    """Union the downloads with a leading ``chemical`` column and convert missing-value tokens to null."""
    tagged = union_by_name(
        df.select(lit(chemical).alias("chemical"), "*")
        for chemical, df in downloads.items()
    )
    return tagged.withColumns(
        {column.name: missing_to_null(column.name) for column in RAW_RESULT_COLUMNS}
    )


def normalize_date_format(landed: DataFrame, pattern: str) -> DataFrame:
    """Convert dates that match a Spark date pattern, such as ``M/d/yyyy``, to the format that cleaning expects."""
    date_col = "activity_start_date"
    return landed.withColumn(
        date_col,
        coalesce(try_to_date(trim(date_col), pattern).cast("string"), date_col),
    )


@cache
def _parsed_columns() -> dict[str, Column]:
    text_columns = {name: col(source) for name, source in _TEXT_SOURCES.items()}
    return text_columns | {
        name: parse(col(source)) for name, (source, parse) in PARSED_SOURCES.items()
    }


@cache
def _derived_column_layers() -> tuple[dict[str, Column], ...]:
    """Return the derived columns in dependency-ordered layers, so that nothing is computed twice."""
    chemical = col("chemical")
    return (
        {
            "is_nondetect": chemistry.is_nondetect(col("detect_condition")),
            "unit_key": chemistry.unit_key(col("unit_raw")),
            "description": lower(
                concat_ws(" ", "activity_media_sub", "location_type", "activity_media")
            ),
        },
        {
            "water_type": chemistry.water_type(col("description")),
            "basis": chemistry.unit_basis(chemical, col("unit_key")),
            "value_for_stats": chemistry.value_for_stats(),
            "std_unit": chemistry.get_chemical_property(chemical, "std_unit"),
        },
        {
            "value_std": chemistry.elemental_value(
                chemical, col("basis"), col("value_for_stats")
            )
        },
    )


def apply_cleaning_rules(typed_results: DataFrame) -> DataFrame:
    """Derive the non-detect flag, water type, values, unit, ``unit_key`` and ``basis`` of typed results."""
    return reduce(
        lambda df, layer: df.withColumns(layer), _derived_column_layers(), typed_results
    )


def parse_results(landed: DataFrame) -> DataFrame:
    """Parse the landed rows into the fact table's columns and apply the cleaning rules without dropping rows."""
    return apply_cleaning_rules(landed.withColumns(_parsed_columns()))


def drop_rules() -> dict[str, Column]:
    """Return the named conditions that exclude a parsed row from the fact table, in order of precedence.

    Rows reported as NO3 or PO4 mostly duplicate another row reported as N or P, so keeping them would
    double-count a measurement.
    """
    return {
        "missing_id": isnull("result_id") | isnull("site_id"),
        "unknown_water": isnull("water_type"),
        "compound_basis": col("basis") == "compound",
    }


def is_valid_result() -> Column:
    """Return a predicate for the parsed rows that belong in the fact table."""
    return ~reduce(or_, drop_rules().values())


def classify_results(landed: DataFrame) -> DataFrame:
    """Return the parsed rows that have both ids and a water type, regardless of unit basis."""
    rules = drop_rules()
    return filter_without_pushdown(
        parse_results(landed), ~(rules["missing_id"] | rules["unknown_water"])
    )


def clean_results(landed: DataFrame, *extra_columns: str) -> DataFrame:
    """Build the fact table, appending ``extra_columns`` from the landed data. Duplicate and undated rows are kept."""
    return filter_without_pushdown(parse_results(landed), is_valid_result()).selectExpr(
        *RESULTS.names, *extra_columns
    )


def with_periods(results: DataFrame) -> DataFrame:
    """Add the ``month_start`` and ``sample_year`` of each result's date."""
    return results.withColumns(
        {"month_start": month_start("sample_date"), "sample_year": year("sample_date")}
    )


def filter_dated(results: DataFrame) -> DataFrame:
    """Return the results that have a date, with month and year columns added."""
    return with_periods(filter_without_pushdown(results, isnotnull("sample_date")))


def filter_with_concentration(results: DataFrame) -> DataFrame:
    """Return the results that have a concentration in the standard unit."""
    return filter_without_pushdown(results, isnotnull("value_std"))


def filter_measurements(results: DataFrame) -> DataFrame:
    """Return the results that have both a date and a concentration."""
    return with_periods(
        filter_without_pushdown(
            results, expr("sample_date IS NOT NULL AND value_std IS NOT NULL")
        )
    )


def filter_positive_measurements(results: DataFrame) -> DataFrame:
    """Return the dated results with a positive value, adding its natural logarithm as ``log_value``."""
    positive = filter_without_pushdown(
        results, expr("sample_date IS NOT NULL AND value_std > 0")
    )
    return with_periods(positive).withColumn("log_value", log("value_std"))
