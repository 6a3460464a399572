"""Streaming repair of incoming export lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import DataStreamWriter

from rillstat.distributed.scratch import cached
from rillstat.operators.exports import inspect_lines, named_rows, rejected_lines
from rillstat.schemas import EXPORT_LAYOUTS
from rillstat.session import map_concurrently
from rillstat.sources.delimited import write_delimited
from rillstat.sources.store import StoredTable
from rillstat.streaming.jobs import StreamJob

_COUNT_KEYS = ("file_name", "layout", "outcome")
_COUNTS_SCHEMA = "file_name string, layout string, outcome string, n bigint"
_QUARANTINE_SCHEMA = "line_id bigint, file_name string, layout string, n_fields int, n_expected int, first_fields array<string>"


class ExportRepairJob(StreamJob):
    """Writes lines that match their layout to ``rows/<layout>`` as CSV with headers, and quarantines the rest.

    A malformed line does not block the rest of its file. Each micro-batch writes to its own
    subdirectory, which is overwritten on replay.
    """

    def __init__(self, lines: DataFrame, output_dir: str):
        super().__init__(
            inspect_lines(lines).drop("line_text", "raw_fields"), output_dir
        )

    def read(self) -> DataFrame:
        """Return line counts by file, layout and outcome."""
        return self._counts().read().groupBy(*_COUNT_KEYS).agg(F.sum("n").alias("n"))

    def read_quarantine(self) -> DataFrame:
        return self._quarantine().read()

    def _counts(self) -> StoredTable:
        return StoredTable(self.spark, f"{self.output_dir}/counts", _COUNTS_SCHEMA)

    def _quarantine(self) -> StoredTable:
        return StoredTable(
            self.spark, f"{self.output_dir}/quarantine", _QUARANTINE_SCHEMA
        )

    def _configure(self, writer: DataStreamWriter) -> DataStreamWriter:
        counts = self._counts()
        quarantine = self._quarantine()

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            label = f"batch-{batch_id}"

            def write_layout(layout: str) -> None:
                write_delimited(
                    named_rows(batch_df, layout),
                    f"{self.output_dir}/rows/{layout}/batch={batch_id:010d}",
                )

            with cached(batch_df):
                quarantine.add(rejected_lines(batch_df), label)
                map_concurrently(self.spark, write_layout, EXPORT_LAYOUTS)
                counts.add(
                    batch_df.groupBy(*_COUNT_KEYS).agg(count("*").alias("n")), label
                )

        return writer.foreachBatch(write_batch)
