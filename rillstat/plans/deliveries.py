"""Stored tables that are updated incrementally, one delivery at a time."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, expr, isnotnull, lit, struct, when

from rillstat.distributed.joins import lookup_join
from rillstat.distributed.scratch import broadcast_if_small, materialize
from rillstat.operators.arrivals import ARRIVED_SCHEMA, VERSION_ORDER, latest_rows
from rillstat.operators.cleaning import clean_results, land_results, with_periods
from rillstat.operators.monthly import estimate_months
from rillstat.schemas import MONTH_KEYS, RESULTS
from rillstat.sources.store import StoredTable


class LatestResults:
    """The latest version of every cleaned result, keyed by ``result_id``.

    Versions are totally ordered, so the outcome is unaffected by delivery order or by replaying all
    or part of a delivery. A merge writes only changed rows. It scans the stored ids and arrival
    times, and sorts only rows whose id recurs. Superseded versions are removed by compaction, which
    runs as they accumulate and has no fixed task count.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = StoredTable(spark, path, ARRIVED_SCHEMA, RESULTS.key)

    def merge(self, delivery: Mapping[str, DataFrame]) -> None:
        """Clean a delivery of raw results, keyed by chemical, and upsert only new results and newer versions."""
        incoming = materialize(clean_results(land_results(delivery), "received_at"))
        inserts, conflicting, existing = self.table.sift(incoming, RESULTS.key)
        candidates = materialize(
            _join_stored_value(
                latest_rows(conflicting, RESULTS.key), existing, col("received_at")
            )
        )
        upserts = candidates.filter("stored IS NULL OR received_at > stored").drop(
            "stored"
        )
        tied = candidates.filter("received_at = stored").drop("stored")
        if not tied.isEmpty():
            version = struct(*VERSION_ORDER)
            higher_versions = _join_stored_value(tied, existing, version).filter(
                version > col("stored")
            )
            upserts = upserts.unionByName(higher_versions.drop("stored"))
        self.table.add(inserts.unionByName(upserts))

    def read(self) -> DataFrame:
        """Return the latest row for each result id."""
        return self.table.read().drop("received_at")


def _join_stored_value(df: DataFrame, stored: DataFrame, value: Column) -> DataFrame:
    """Add a ``stored`` column holding ``value`` from the stored row with the same id, or null if there is none."""
    return df.join(
        stored.select(*RESULTS.key, value.alias("stored")), list(RESULTS.key), "left"
    )


class MonthlySummary:
    """All cleaned results delivered so far, and their monthly estimates.

    Exact medians and site counts cannot be updated incrementally, so the months affected by a
    delivery are recomputed from their stored results. Results are partitioned by year and sorted
    by month so that the scan can skip unaffected months.
    """

    _SUMMARY_SCHEMA = (
        "chemical string, water_type string, month_start date, n bigint, n_sites bigint, nd_frac double,"
        " mean_value double, median_value double, change_kind string, delivery_id string"
    )

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            f"{RESULTS.schema}, delivery_id string, month_start date, sample_year int"
        )
        self._results = StoredTable(
            spark, f"{path}/results", schema, partition_by=["sample_year"]
        )
        self._summary = StoredTable(
            spark, f"{path}/summary", self._SUMMARY_SCHEMA, key=MONTH_KEYS
        )

    def apply(self, delivery: Mapping[str, DataFrame], delivery_id: str) -> None:
        """Ingest a delivery of raw results, keyed by chemical. Idempotent per ``delivery_id``."""
        if not delivery_id:
            raise ValueError(
                "A delivery needs an id, by which a repeat of it is recognised"
            )
        if self._summary.has(delivery_id):
            return
        delivery_id_col = lit(delivery_id)
        cleaned = with_periods(clean_results(land_results(delivery))).withColumn(
            "delivery_id", delivery_id_col
        )
        self._results.add(
            cleaned.sortWithinPartitions("sample_year", "month_start"), delivery_id
        )

        stored = self._results.read()
        delivered = stored.filter(
            (col("delivery_id") == delivery_id_col) & isnotnull("month_start")
        )
        months = materialize(delivered.select(*MONTH_KEYS).distinct())
        affected = lookup_join(
            stored.filter(_build_month_filter(months)),
            broadcast_if_small(months),
            MONTH_KEYS,
            "left_semi",
        )

        existing = self._summary.read().select(
            *MONTH_KEYS, lit("updated").alias("change_kind")
        )
        changes = lookup_join(estimate_months(affected), existing, MONTH_KEYS).fillna(
            "inserted", ["change_kind"]
        )
        self._summary.add(
            changes.withColumn("delivery_id", delivery_id_col), delivery_id
        )

    def read(self, delivery_id: str) -> DataFrame:
        """Return the summary. ``change_kind`` shows how the latest delivery, ``delivery_id``, affected each row."""
        change_kind = when(
            col("delivery_id") == delivery_id, col("change_kind")
        ).otherwise("unchanged")
        return (
            self._summary.read()
            .withColumn("change_kind", change_kind)
            .drop("delivery_id")
        )


def _build_month_filter(df: DataFrame) -> Column:
    """Collect the months in ``df`` (at most twelve per year) into a literal filter that allows predicate pushdown."""
    months = df.agg(collect_set(col("month_start").cast("string"))).first()[0]
    years = {month[:4] for month in months}
    dates = [f"DATE '{month}'" for month in months]
    return expr(
        f"sample_year IN ({', '.join(years)}) AND month_start IN ({', '.join(dates)})"
        if months
        else "false"
    )
