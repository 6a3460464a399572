"""Streaming jobs that enrich cleaned results, deduplicate them, or pair them by sampling trip."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    isnotnull,
    lit,
    monotonically_increasing_id,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from rillstat.distributed.joins import salted_join
from rillstat.distributed.scratch import materialize_for_stream
from rillstat.operators.cleaning import (
    clean_results,
    land_results,
    filter_with_concentration,
)
from rillstat.operators.views import enrich_results
from rillstat.schemas import RESULTS
from rillstat.sources.store import StoredTable
from rillstat.streaming.feeds import deduplicate_stream
from rillstat.streaming.jobs import AppendJob, StreamJob

_TRIP_KEYS = ("site_id", "activity_identifier")
_MICROS_PER_DAY = 86_400 * 10**6
_READINGS_SCHEMA = (
    "site_id string, activity_identifier string, chemical string, result_id string, sample_date date,"
    " value_std double, micros bigint, batch bigint, salt bigint"
)
_PAIRS_SCHEMA = (
    "site_id string, activity_identifier string, sample_date date, nitrate_id string, ortho_id string,"
    " nitrate_value double, ortho_value double"
)


def build_enrichment_job(
    feeds: Mapping[str, DataFrame], sites: DataFrame, output_dir: str
) -> AppendJob:
    """Build a job that appends cleaned results, enriched from a snapshot of ``sites`` taken at build time."""
    return AppendJob(
        enrich_results(
            clean_results(land_results(feeds)), materialize_for_stream(sites)
        ),
        output_dir,
    )


def build_deduplication_job(
    feeds: Mapping[str, DataFrame], output_dir: str
) -> AppendJob:
    """Build a job that appends the first occurrence of each distinct cleaned row.

    Duplicates can arrive years later, so state is never evicted. The state store holds a SHA-256
    digest of each row instead of the full row.
    """
    # Adding zero normalizes -0.0 to 0.0 so that both produce the same digest.
    values = [
        expr(f"{c.name} + 0D AS {c.name}") if c.data_type == "double" else c.name
        for c in RESULTS.columns
    ]
    digest = unhex(sha2(to_json(struct(*values)), 256))
    results = clean_results(land_results(feeds))
    return AppendJob(
        deduplicate_stream(results.withColumn("digest", digest), ["digest"]).drop(
            "digest"
        ),
        output_dir,
    )


class TripPairingJob(StreamJob):
    """Appends nitrate/orthophosphate pairs from the same site and trip that arrived at most ``within_days`` apart.

    A watermark would drop rows from files that are read late. Instead, each micro-batch is stored and
    joined to the stored rows within the time window, so files can arrive out of order and each pair is
    emitted once, when its second row is processed. The join is salted to handle skewed trip IDs.
    """

    def __init__(
        self, feeds: Mapping[str, DataFrame], output_dir: str, within_days: int = 90
    ):
        results = filter_with_concentration(
            clean_results(land_results(feeds), "activity_identifier", "received_at")
        )
        # Arrival timestamps have no time zone. Measuring from a fixed epoch keeps every day 24 hours long.
        micros = expr(
            "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', received_at) AS micros"
        )
        readings = results.select(
            *_TRIP_KEYS, "chemical", "result_id", "sample_date", "value_std", micros
        )
        super().__init__(readings.filter(isnotnull("activity_identifier")), output_dir)
        self._reach = within_days * _MICROS_PER_DAY

    def read(self) -> DataFrame:
        return self._pairs().read()

    def _pairs(self) -> StoredTable:
        return StoredTable(self.spark, f"{self.output_dir}/table", _PAIRS_SCHEMA)

    def _configure(self, writer: DataStreamWriter) -> DataStreamWriter:
        pairs = self._pairs()
        readings = StoredTable(
            self.spark, f"{self.output_dir}/readings", _READINGS_SCHEMA
        )

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            label = f"batch-{batch_id}"
            # Sort by arrival time so later batches can use min/max statistics to skip row groups outside their window.
            metadata_columns = {
                "batch": lit(batch_id).cast("long"),
                "salt": monotonically_increasing_id(),
            }
            readings.add(
                batch_df.withColumns(metadata_columns).sortWithinPartitions("micros"),
                label,
            )
            pairs.add(self._new_pairs(readings.read(), batch_id), label)

        return writer.foreachBatch(write_batch)

    def _new_pairs(self, readings: DataFrame, batch_id: int) -> DataFrame:
        is_new = col("batch") == batch_id
        min_micros, max_micros = (
            readings.filter(is_new)
            .agg(F.min("micros"), F.max("micros"))
            .fillna(0)
            .first()
        )
        candidates = readings.filter(
            col("micros").between(min_micros - self._reach, max_micros + self._reach)
        )

        def build_join_side(chemical: str, new_nitrate: Column) -> DataFrame:
            payload = struct("result_id", "sample_date", "value_std", "micros").alias(
                chemical
            )
            return candidates.filter(col("chemical") == chemical).select(
                *_TRIP_KEYS, "salt", payload, new_nitrate.alias("new_nitrate")
            )

        # New nitrate rows join to all ortho rows; older nitrate rows join only to new ortho rows.
        ortho_join_key = explode(
            when(is_new, lit([True, False])).otherwise(lit([True]))
        )
        joined = salted_join(
            build_join_side("nitrate", is_new),
            build_join_side("ortho", ortho_join_key),
            [*_TRIP_KEYS, "new_nitrate"],
        )
        return joined.filter(
            f"abs(nitrate.micros - ortho.micros) <= {self._reach}"
        ).selectExpr(
            *(
                *_TRIP_KEYS,
                "nitrate.sample_date",
                "nitrate.result_id AS nitrate_id",
                "ortho.result_id AS ortho_id",
            ),
            *("nitrate.value_std AS nitrate_value", "ortho.value_std AS ortho_value"),
        )
