"""Base classes for streaming jobs.

A job stores its checkpoint and output under one directory. When restarted with that directory, it
resumes from the checkpoint with exactly-once semantics.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rillstat.sources.store import StoredTable


class StreamJob(ABC):
    """Base class for jobs that write a streaming DataFrame to an output directory."""

    def __init__(self, stream_df: DataFrame, output_dir: str):
        self.spark = stream_df.sparkSession
        self.rows = stream_df
        self.output_dir = output_dir

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as "1 minute"; if omitted, process available files and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self._configure(self.rows.writeStream).trigger(**trigger)
        return writer.option(
            "checkpointLocation", f"{self.output_dir}/checkpoint"
        ).start()

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the output written so far."""

    @abstractmethod
    def _configure(self, writer: DataStreamWriter) -> DataStreamWriter:
        """Configure the writer's sink."""


class AppendJob(StreamJob):
    """Appends the stream's rows to the Parquet directory ``table``."""

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.rows.schema.toDDL()).parquet(
            f"{self.output_dir}/table"
        )

    def _configure(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.format("parquet").option("path", f"{self.output_dir}/table")


class UpsertJob(StreamJob):
    """Upserts each micro-batch into the stored table ``table``, writing only the changed keys."""

    schema: str
    key: tuple[str, ...]

    def read(self) -> DataFrame:
        return self._table().read()

    def _apply(self, batch_df: DataFrame, table: StoredTable, label: str) -> None:
        """Upsert the rows for the keys in ``batch_df`` in a single commit."""
        table.add(batch_df, label)

    def _table(self) -> StoredTable:
        return StoredTable(
            self.spark, f"{self.output_dir}/table", self.schema, self.key
        )

    def _configure(self, writer: DataStreamWriter) -> DataStreamWriter:
        table = self._table()

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            label = f"batch-{batch_id}"
            if table.has(label):
                # A replayed batch must still be fully evaluated, or the state store would miss its updates.
                batch_df.write.format("noop").mode("append").save()
            else:
                self._apply(batch_df, table, label)

        return writer.outputMode("update").foreachBatch(write_batch)
