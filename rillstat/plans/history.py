"""Result version history with validity periods (SCD Type 2), so that past reports can be reproduced."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, lit

from rillstat.distributed.groups import split_by_group_size
from rillstat.distributed.joins import lookup_join
from rillstat.distributed.ordering import GroupOrder
from rillstat.distributed.scratch import materialize
from rillstat.operators.arrivals import ARRIVED_SCHEMA, latest_rows
from rillstat.operators.cleaning import clean_results, land_results
from rillstat.schemas import RESULTS
from rillstat.sources.store import StoredTable

_KEY = ["result_id", "received_at"]


class ResultHistory:
    """History table with one row per result id and arrival time. A change in content starts a new version.

    Unchanged resends are stored too, since a late delivery may fall between two identical rows and turn the
    second into a new version. The outcome is therefore unaffected by delivery order or replays.
    Ids with more than ``in_memory`` rows are sorted across multiple tasks; ids with a single row skip sorting.
    """

    def __init__(self, spark: SparkSession, path: str, in_memory: int = 100_000):
        self._table = StoredTable(
            spark,
            path,
            f"{ARRIVED_SCHEMA}, version_no int, valid_to timestamp_ntz",
            _KEY,
        )
        self._in_memory = in_memory

    def merge(self, delivery: Mapping[str, DataFrame]) -> None:
        """Clean a delivery of raw results, keyed by chemical, and rewrite the history of the affected ids only."""
        incoming = materialize(clean_results(land_results(delivery), "received_at"))
        inserts, conflicting, existing = self._table.sift(incoming, RESULTS.key)
        deduplicated = materialize(
            latest_rows(conflicting.union(existing.select(*conflicting.columns)), _KEY)
        )
        regular, skewed = split_by_group_size(
            deduplicated, ["result_id"], self._in_memory
        )
        initial_versions = inserts.withColumns(
            {"version_no": lit(1), "valid_to": lit(None).cast("timestamp_ntz")}
        )
        versioned = _assign_versions_by_window(regular).unionByName(initial_versions)
        self._table.add(
            versioned
            if skewed is None
            else versioned.unionByName(_assign_versions_by_join(skewed))
        )

    def read(self) -> DataFrame:
        """Return one row per version, with a 1-based ``version_no``, ``valid_from`` and an exclusive ``valid_to``."""
        versions = self._table.read().filter("version_no IS NOT NULL")
        return versions.selectExpr(
            *RESULTS.names, "version_no", "received_at AS valid_from", "valid_to"
        )

    def as_of(self, timestamp: datetime) -> DataFrame:
        """Return a snapshot of the results at ``timestamp``, which is timezone-naive like the arrival times."""
        as_of_ts = lit(timestamp.isoformat()).cast("timestamp_ntz")
        is_current = (col("valid_from") <= as_of_ts) & (
            isnull("valid_to") | (as_of_ts < col("valid_to"))
        )
        return self.read().filter(is_current).select(*RESULTS.names)


def _assign_versions_by_window(df: DataFrame) -> DataFrame:
    """Set ``version_no`` and ``valid_to`` on rows that differ from the previous row with the same id."""
    over_clause = "OVER (PARTITION BY result_id ORDER BY received_at)"
    # Compare column by column, since a struct of the content would be shuffled as a second copy of the row.
    is_unchanged = " AND ".join(
        f"{name} <=> lag({name}) {over_clause}" for name in RESULTS.names
    )
    return df.withColumn("starts", ~expr(is_unchanged)).selectExpr(
        *df.columns,
        f"if(starts, int(count_if(starts) {over_clause}), NULL) AS version_no",
        f"if(starts, lead(if(starts, received_at, NULL)) IGNORE NULLS {over_clause}, NULL) AS valid_to",
    )


def _assign_versions_by_join(df: DataFrame) -> DataFrame:
    """Assign versions by numbering rows and self-joining adjacent ones, so no task holds all rows of a skewed id."""
    order = GroupOrder(["result_id"], "received_at")
    position = col("place")
    numbered = materialize(order.number(df, "place", "size"))
    previous = numbered.select(*RESULTS.names, (position + 1).alias("place"))
    version_starts = lookup_join(
        numbered, previous, previous.columns, "left_anti"
    ).select(*_KEY)
    versions = materialize(order.number(version_starts, "place", "size"))
    next_versions = versions.select(
        "result_id", (position - 1).alias("place"), col("received_at").alias("valid_to")
    )
    periods = lookup_join(versions, next_versions, ["result_id", "place"])
    return lookup_join(
        df,
        periods.select(
            *_KEY, (position + 1).cast("int").alias("version_no"), "valid_to"
        ),
        _KEY,
    )
