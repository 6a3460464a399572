"""Streaming jobs that maintain summary tables. Results can arrive years late, so none uses a watermark."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnull, lag, lead, lit

from rillstat.distributed.scratch import cached, materialize_for_join
from rillstat.operators.cleaning import (
    clean_results,
    filter_dated,
    land_results,
    filter_measurements,
)
from rillstat.operators.monthly import nondetect_fraction
from rillstat.operators.quality import orphans
from rillstat.schemas import MONTH_KEYS, SERIES_KEYS
from rillstat.sources.store import StoredTable
from rillstat.streaming.feeds import deduplicate_stream
from rillstat.streaming.jobs import UpsertJob


class MonthlyStatsJob(UpsertJob):
    """Maintains the count, exact distinct site count, non-detect fraction and mean for each month with a value."""

    schema = (
        "chemical string, water_type string, month_start date, n bigint, n_sites bigint, nd_frac double,"
        " mean_value double"
    )
    key = MONTH_KEYS

    def __init__(self, feeds: Mapping[str, DataFrame], output_dir: str):
        results = filter_dated(clean_results(land_results(feeds)))
        # Collecting a set of sites per month would create an unbounded state row. Instead, emit a
        # marker row for each site's first occurrence in a month and count the markers.
        site_month_keys = [*MONTH_KEYS, "site_id"]
        site_markers = deduplicate_stream(
            results.select(site_month_keys), site_month_keys
        )
        readings = results.select(*MONTH_KEYS, "value_std", "is_nondetect")
        monthly_stats = (
            readings.unionByName(site_markers, allowMissingColumns=True)
            .groupBy(*MONTH_KEYS)
            .agg(
                count("value_std").alias("n"),
                count("site_id").alias("n_sites"),
                nondetect_fraction().alias("nd_frac"),
                avg("value_std").alias("mean_value"),
            )
        )
        super().__init__(monthly_stats.filter("n > 0"), output_dir)


class OrphanMonitorJob(UpsertJob):
    """Tracks site IDs referenced by results but missing from ``sites``, with their result count and date range."""

    schema = "site_id string, n bigint, first_date date, last_date date"
    key = ("site_id",)

    def __init__(
        self, feeds: Mapping[str, DataFrame], sites: DataFrame, output_dir: str
    ):
        # Aggregate before the join so that a high-volume site contributes only one row per batch.
        site_stats = (
            clean_results(land_results(feeds))
            .groupBy("site_id")
            .agg(
                count("*").alias("n"),
                F.min("sample_date").alias("first_date"),
                F.max("sample_date").alias("last_date"),
            )
        )
        super().__init__(site_stats, output_dir)
        self._listed = materialize_for_join(sites.select("site_id"))

    def _apply(self, batch_df: DataFrame, table: StoredTable, label: str) -> None:
        table.add(orphans(batch_df, self._listed), label)

    def read(self) -> DataFrame:
        """Return the orphans found so far, excluding any that have since been added to the site list."""
        return orphans(super().read(), self._listed)


class SiteStatusJob(UpsertJob):
    """Tracks the maximum value on each of the two latest sample dates per site and chemical.

    The stored table serves as state: each micro-batch's dates are ranked together with the two stored dates.
    """

    schema = (
        "site_id string, chemical string, n bigint, last_date date, last_value double, previous_date date,"
        " previous_value double"
    )
    key = SERIES_KEYS

    def __init__(self, feeds: Mapping[str, DataFrame], output_dir: str):
        readings = filter_measurements(clean_results(land_results(feeds))).select(
            *SERIES_KEYS, "sample_date", "value_std"
        )
        super().__init__(readings, output_dir)

    def _apply(self, batch_df: DataFrame, table: StoredTable, label: str) -> None:
        unpivot_expr = "stack(2, last_date, last_value, n, previous_date, previous_value, 0L) AS (sample_date, value_std, n)"
        with cached(
            _summarize_latest_two_days(batch_df.withColumn("n", lit(1)))
        ) as updates:
            candidates = (
                table.read_matching(updates)
                .unionByName(updates)
                .selectExpr(*SERIES_KEYS, unpivot_expr)
            )
            table.add(_summarize_latest_two_days(candidates.dropna()), label)


def _summarize_latest_two_days(readings: DataFrame) -> DataFrame:
    """Return one status row per site and chemical. Each input row represents ``n`` results."""
    daily_stats = readings.groupBy(*SERIES_KEYS, "sample_date").agg(
        F.max("value_std").alias("peak"), F.sum("n").alias("n")
    )
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("sample_date")
    status = daily_stats.select(
        *SERIES_KEYS,
        F.sum("n").over(series_window).alias("n"),
        col("sample_date").alias("last_date"),
        col("peak").alias("last_value"),
        lag("sample_date").over(series_window).alias("previous_date"),
        lag("peak").over(series_window).alias("previous_value"),
        lead("sample_date").over(series_window).alias("next_date"),
    )
    return status.filter(isnull("next_date")).drop("next_date")
