"""Aggregations of results by site, county and watershed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    explode,
    lit,
    row_number,
    stack,
    substring,
)

from rillstat.distributed.joins import lookup_join
from rillstat.distributed.medians import aggregate_with_median
from rillstat.distributed.scratch import materialize, materialize_for_join
from rillstat.functions.chemistry import CHEMICALS
from rillstat.operators.cleaning import filter_dated, filter_with_concentration
from rillstat.operators.monthly import summarize_groups_with_median, nondetect_fraction
from rillstat.operators.sites import join_watersheds
from rillstat.schemas import SERIES_KEYS, WATER_KEYS, WATERSHED_KEYS


def summarize_sites(results: DataFrame, sites: DataFrame) -> DataFrame:
    """Return coordinates, date range and summary statistics for every listed site and chemical, even without results."""
    series_stats = aggregate_with_median(
        materialize(
            results.select(*SERIES_KEYS, "sample_date", "value_std", "is_nondetect")
        ),
        SERIES_KEYS,
        "value_std",
        count("*").alias("n_results"),
        count("value_std").alias("n_values"),
        nondetect_fraction().alias("nd_frac"),
        F.min("sample_date").alias("first_date"),
        F.max("sample_date").alias("last_date"),
        avg("value_std").alias("mean_value"),
        F.max("value_std").alias("max_value"),
    )
    all_series = sites.withColumn("chemical", explode(lit(list(CHEMICALS))))
    return (
        all_series.join(series_stats, list(SERIES_KEYS), "left")
        .fillna(0, ["n_results", "n_values"])
        .select(
            *SERIES_KEYS,
            *(
                "site_name",
                "lat",
                "lon",
                "n_results",
                "n_values",
                "nd_frac",
                "first_date",
                "last_date",
            ),
            *("mean_value", "median_value", "max_value"),
        )
    )


def roll_up_counties(results: DataFrame, sites: DataFrame) -> DataFrame:
    """Compute yearly statistics per county, per state and overall. Unlisted sites are grouped under null codes.

    Medians and site counts are not additive, so every level is aggregated directly from the results.
    """
    year_keys = [*WATER_KEYS, "sample_year"]
    county_lookup = materialize_for_join(
        sites.selectExpr("site_id", "county_fips5 AS county")
    )
    joined = lookup_join(filter_dated(results), county_lookup, ["site_id"])
    county = col("county")
    state = substring("county", 1, 2)
    null_code = lit(None).cast("string")
    levels = {
        "county": (state, county),
        "state": (state, null_code),
        "all": (null_code, null_code),
    }
    area_keys = ["area_level", "state_code", "county_fips5"]
    stacked_levels = stack(
        lit(len(levels)),
        *(c for name, codes in levels.items() for c in (lit(name), *codes)),
    )
    return summarize_groups_with_median(
        joined.select("*", stacked_levels.alias(*area_keys)), [*year_keys, *area_keys]
    )


def top_sites_by_median(
    results: DataFrame, sites: DataFrame, top_n: int = 5, min_values: int = 5
) -> DataFrame:
    """Return each watershed's ``top_n`` sites by lower median, among those with at least ``min_values`` values.

    Spark keeps only the first ``top_n`` rows per group in each task before the shuffle, so large watersheds cause no skew.
    """
    keys = [*WATER_KEYS, "site_id"]
    values = materialize(filter_with_concentration(results).select(*keys, "value_std"))
    site_medians = aggregate_with_median(
        values, keys, "value_std", count("*").alias("n"), lower=True
    )
    rank_window = Window.partitionBy(*WATERSHED_KEYS).orderBy(
        desc("median_value"), "site_id"
    )
    return (
        join_watersheds(site_medians.filter(col("n") >= min_values), sites, "site_name")
        .withColumn("site_rank", row_number().over(rank_window))
        .filter(col("site_rank") <= top_n)
        .select(
            *WATERSHED_KEYS, "site_rank", "site_id", "site_name", "n", "median_value"
        )
    )
