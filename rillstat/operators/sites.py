"""Build the site table and detect conflicts between its sources."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from rillstat.distributed.joins import lookup_join, union_by_name
from rillstat.distributed.scratch import materialize_for_join
from rillstat.functions.parsing import missing_to_null, parse_number, zero_pad
from rillstat.schemas import RAW_SITE_COLUMNS

_RAW_ID = "monitoring_location_identifier"
_RAW_ATTRIBUTES = [column.name for column in RAW_SITE_COLUMNS if column.name != _RAW_ID]


def union_site_records(site_lists: Sequence[DataFrame]) -> DataFrame:
    """Union all records that have a site id, adding ``precedence`` to order them by list and then by line."""
    records = union_by_name(
        df.withColumn("list_no", lit(list_no)) for list_no, df in enumerate(site_lists)
    )
    return records.select(
        missing_to_null(_RAW_ID).alias("site_id"),
        struct("list_no", "line_no").alias("precedence"),
        *(missing_to_null(name).alias(name) for name in _RAW_ATTRIBUTES),
    ).filter(isnotnull("site_id"))


def deduplicate_sites(site_lists: Sequence[DataFrame]) -> DataFrame:
    """Return one typed row per site, taken from its first record. Nulls are not filled from later records."""
    # Precedence is unique, so every min_by picks the same record. Aggregating per column allows column pruning.
    first_values = [min_by(name, "precedence").alias(name) for name in _RAW_ATTRIBUTES]
    records = union_site_records(site_lists).groupBy("site_id").agg(*first_values)
    return records.select(
        "site_id",
        col("monitoring_location_name").alias("site_name"),
        parse_number(col("latitude_measure")).alias("lat"),
        parse_number(col("longitude_measure")).alias("lon"),
        col("huc_eight_digit_code").alias("huc8"),
        col("state_code").alias("state_fips"),
        concat(zero_pad(col("state_code"), 2), zero_pad(col("county_code"), 3)).alias(
            "county_fips5"
        ),
        col("provider_name").alias("provider"),
    )


def find_conflicting_attributes(site_lists: Sequence[DataFrame]) -> DataFrame:
    """Return one row per site and raw column with conflicting values, including the value the site table keeps."""
    unpivoted = union_site_records(site_lists).unpivot(
        ["site_id", "precedence"], _RAW_ATTRIBUTES, "column_name", "text"
    )
    value_counts = unpivoted.groupBy("site_id", "column_name", "text").agg(
        count("*").alias("n"), F.min("precedence").alias("precedence")
    )
    return (
        value_counts.groupBy("site_id", "column_name")
        .agg(
            F.sum("n").alias("n_records"),
            count("text").alias("n_values"),
            min_by("text", "precedence").alias("kept_value"),
        )
        .filter(col("n_values") > 1)
    )


def has_valid_coordinates() -> Column:
    """Return whether a site has valid coordinates. Providers use (0, 0) as a placeholder for an unknown location."""
    lat, lon = col("lat"), col("lon")
    return coalesce(
        lat.between(-90, 90) & lon.between(-180, 180) & ((lat != 0) | (lon != 0)),
        lit(False),
    )


def find_location_problems(sites: DataFrame) -> DataFrame:
    """Return one row per site and ``problem``: missing or invalid coordinates, watershed code or county code."""
    checks = {
        "no_position": ~has_valid_coordinates(),
        "no_watershed": isnull("huc8"),
        "malformed_watershed": ~col("huc8").rlike(r"^[0-9]{8}\z"),
        # Padding turns a missing state or county code into zeros.
        "malformed_county": ~col("county_fips5").rlike(
            r"^(?!00)[0-9]{2}(?!000)[0-9]{3}\z"
        ),
    }
    problems = array_compact(
        array(*(when(condition, problem) for problem, condition in checks.items()))
    )
    return sites.select(
        "site_id",
        explode(problems).alias("problem"),
        "lat",
        "lon",
        "huc8",
        "county_fips5",
        "provider",
    )


def join_watersheds(df: DataFrame, sites: DataFrame, *attributes: str) -> DataFrame:
    """Join ``huc8`` and the given site attributes onto ``df``, dropping rows whose site has no watershed code."""
    site_lookup = sites.filter(isnotnull("huc8")).select("site_id", "huc8", *attributes)
    return lookup_join(df, materialize_for_join(site_lookup), ["site_id"], "inner")
