"""Streaming sources for directories of incoming Parquet files."""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rillstat.functions.chemistry import CHEMICALS
from rillstat.schemas import EXPORT_LINE_SCHEMA, RESULT_FEED_SCHEMA

# Caps the micro-batch size, and so the rows a hot key can send to one task, regardless of the backlog.
# Remaining files wait for the next batch. No job uses a watermark, so batch boundaries do not affect results.
BATCH_LIMIT_OPTIONS = {"maxBytesPerTrigger": str(4 * 2**30)}


def read_result_streams(
    spark: SparkSession,
    input_dir: str,
    options: Mapping[str, str] = BATCH_LIMIT_OPTIONS,
) -> dict[str, DataFrame]:
    """Return a stream of raw results per chemical, read from Parquet files in ``<input_dir>/<chemical>_results``."""
    reader = spark.readStream.schema(RESULT_FEED_SCHEMA).options(**options)
    return {
        chemical: reader.parquet(f"{input_dir}/{chemical}_results")
        for chemical in CHEMICALS
    }


def read_export_line_stream(
    spark: SparkSession,
    input_dir: str,
    options: Mapping[str, str] = BATCH_LIMIT_OPTIONS,
) -> DataFrame:
    """Return a stream of export lines, read from Parquet files in ``<input_dir>/export_lines``."""
    return (
        spark.readStream.schema(EXPORT_LINE_SCHEMA)
        .options(**options)
        .parquet(f"{input_dir}/export_lines")
    )


def deduplicate_stream(stream_df: DataFrame, keys: list[str]) -> DataFrame:
    """Deduplicate a stream on ``keys``, emitting one row when a key is first seen.

    Spark shuffles every duplicate to the task that holds its key's state. To limit skew, each Arrow
    batch is deduplicated before the shuffle, which cuts a hot key's row count a thousandfold.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "_row", [np.arange(len(batch))]
            )
            first_rows = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_rows["_row_min"].to_numpy())

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        keys
    )
