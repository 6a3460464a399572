"""Data quality audits of the cleaning rules: dropped rows, parse failures and unvalidated assumptions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from rillstat.distributed.joins import lookup_join
from rillstat.distributed.medians import aggregate_with_median
from rillstat.distributed.scratch import materialize
from rillstat.functions.chemistry import CHEMICALS
from rillstat.operators.cleaning import (
    PARSED_SOURCES,
    classify_results,
    drop_rules,
    parse_results,
    filter_with_concentration,
)

# Unit keys known to mean milligrams per litre.
_TRUSTED_UNITS = [
    f"mg/l{token}"
    for c in CHEMICALS.values()
    for token in (c.elemental_token, c.compound_token)
]


def with_cleaning_outcome(landed: DataFrame) -> DataFrame:
    """Add a ``fate`` column to the landed rows: the first matching drop rule, or the row's usability if kept."""
    outcome_conditions = {
        **drop_rules(),
        "kept_undated": isnull("sample_date"),
        "kept_no_value": isnull("value_std"),
        "kept_usable": lit(True),
    }
    outcome = coalesce(
        *(when(condition, label) for label, condition in outcome_conditions.items())
    )
    return parse_results(landed).select(*landed.columns, outcome.alias("fate"))


def get_dropped_rows(outcomes: DataFrame) -> DataFrame:
    """Return the rows of ``with_cleaning_outcome`` that are excluded from the fact table."""
    return outcomes.filter(col("fate").isin(*drop_rules()))


def count_cleaning_outcomes(outcomes: DataFrame) -> DataFrame:
    """Return the count and share of each chemical's raw rows per cleaning outcome."""
    counts = outcomes.groupBy("chemical", "fate").agg(count("*").alias("n"))
    return counts.withColumn(
        "row_share", expr("n / sum(n) OVER (PARTITION BY chemical)")
    )


def count_unparseable_values(landed: DataFrame) -> DataFrame:
    """Count the occurrences of each non-null date, value or limit that fails to parse."""
    failures = [
        when(isnull(parse(col(source))), col(source)).alias(source)
        for source, parse in PARSED_SOURCES.values()
    ]
    return (
        landed.select("chemical", *failures)
        .unpivot("chemical", None, "column_name", "raw_text")
        .filter(isnotnull("raw_text"))
        .groupBy("chemical", "column_name", "raw_text")
        .agg(count("*").alias("n"))
    )


def summarize_units(landed: DataFrame) -> DataFrame:
    """Summarize each reported unit and its basis, flagging non-mg/L units that are treated as mg/L as ``suspect``."""
    keys = ["chemical", "unit_key", "basis"]
    classified = materialize(
        classify_results(landed).select(*keys, "unit_raw", "site_id", "value_for_stats")
    )
    usage = classified.groupBy(*keys).agg(
        count("*").alias("n"),
        count_distinct("site_id").alias("n_sites"),
        count_distinct("unit_raw").alias("n_spellings"),
    )
    is_suspect = (col("basis") != "none") & ~col("unit_key").isin(_TRUSTED_UNITS)
    return lookup_join(
        usage, aggregate_with_median(classified, keys, "value_for_stats"), keys
    ).withColumn("suspect", is_suspect)


def match_compound_to_elemental(landed: DataFrame) -> DataFrame:
    """Compare NO3 or PO4 results with elemental ones per sampling activity; ``lost`` means no elemental match.

    Rows without an activity id cannot be shown to belong together, so they are always unmatched.
    """
    value = col("value_std")
    compound = when(col("basis") == "compound", value)
    elemental = when(
        (col("basis") == "elemental") & isnotnull("activity_identifier"), value
    )
    return (
        filter_with_concentration(classify_results(landed))
        .groupBy("chemical", "site_id", "activity_identifier")
        .agg(
            count(compound).alias("n_compound"),
            avg(compound).alias("compound_mean"),
            count(elemental).alias("n_elemental"),
            avg(elemental).alias("elemental_mean"),
        )
        .filter(col("n_compound") > 0)
        .withColumn("lost", col("n_elemental") == 0)
    )


def summarize_site_water_types(results: DataFrame, *aggregates: Column) -> DataFrame:
    """Return each site's result count per water type, any extra ``aggregates``, and its ``main_type``.

    ``main_type`` is the more frequent type. Ties go to groundwater, and it is null if no result has a type.
    """
    counts = results.groupBy("site_id").agg(
        count_if(col("water_type") == "groundwater").alias("n_groundwater"),
        count_if(col("water_type") == "surface_water").alias("n_surface_water"),
        *aggregates,
    )
    n_ground = col("n_groundwater")
    n_surface = col("n_surface_water")
    return counts.withColumn(
        "main_type",
        when(n_surface > n_ground, "surface_water").when(n_ground > 0, "groundwater"),
    )


def find_mixed_water_sites(results: DataFrame, sites: DataFrame) -> DataFrame:
    """Return the sites whose results feed both the groundwater and the surface-water summaries."""
    mixed_sites = summarize_site_water_types(results).filter(
        (col("n_groundwater") > 0) & (col("n_surface_water") > 0)
    )
    enriched = mixed_sites.join(sites, "site_id", "left")
    return enriched.select(
        "site_id", "site_name", "n_groundwater", "n_surface_water", "main_type"
    )
