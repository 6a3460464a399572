"""Ranks and running sums within groups that are too large for one task.

A window function sends each group to a single task. This module range-partitions the rows
instead, so a large group spans many partitions (slices). The window runs within each slice, and
only the slice totals, one row each, are combined in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, zeroifnull

from rillstat.distributed.joins import lookup_join
from rillstat.distributed.scratch import materialize, materialize_for_join

SLICE = "_slice"


class GroupOrder:
    """A row ordering within each group of ``keys``. The ordering must have no ties within a group."""

    def __init__(self, keys: Sequence[str], *order: Column | str):
        self.keys = list(keys)
        self.order = list(order)

    def slice(self, df: DataFrame) -> DataFrame:
        """Tag each row with its range partition id. Boundaries are sampled, so materialize to keep them stable."""
        partitioned_df = df.repartitionByRange(*self.keys, *self.order)
        return materialize(partitioned_df.withColumn(SLICE, spark_partition_id()))

    def running_sums(self, sliced_df: DataFrame, **measures: Column) -> DataFrame:
        """For each measure, add ``<name>_before`` (sum over the group's preceding rows) and ``<name>_total``."""
        preceding = (Window.unboundedPreceding, -1)
        group_window = Window.partitionBy(*self.keys)
        preceding_slices = group_window.orderBy(SLICE).rowsBetween(*preceding)
        preceding_rows = (
            Window.partitionBy(*self.keys, SLICE)
            .orderBy(*self.order)
            .rowsBetween(*preceding)
        )

        totals = sliced_df.groupBy(*self.keys, SLICE).agg(
            *(F.sum(m).alias(name) for name, m in measures.items())
        )
        offsets = totals.select(
            *self.keys,
            SLICE,
            *(
                zeroifnull(F.sum(name).over(preceding_slices)).alias(f"{name}_offset")
                for name in measures
            ),
            *(
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in measures
            ),
        )
        sums = {
            f"{name}_before": col(f"{name}_offset")
            + zeroifnull(F.sum(measure).over(preceding_rows))
            for name, measure in measures.items()
        }
        joined_df = lookup_join(
            sliced_df, materialize_for_join(offsets), [*self.keys, SLICE], "inner"
        )
        return joined_df.withColumns(sums).drop(
            *(f"{name}_offset" for name in measures)
        )

    def number(self, df: DataFrame, index: str, size: str) -> DataFrame:
        """Add each row's zero-based position in its group as ``index`` and the group's row count as ``size``."""
        numbered_df = self.running_sums(self.slice(df), _rows=lit(1))
        return numbered_df.withColumnsRenamed(
            {"_rows_before": index, "_rows_total": size}
        ).drop(SLICE)
