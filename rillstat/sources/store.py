"""Parquet tables with atomic commits.

Overwriting a Parquet directory deletes the old rows before the new ones exist, and appending to it
duplicates rows when a job is retried. Here each write goes to its own directory and becomes visible only
once an empty marker file commits it. Nothing is overwritten or deleted, so a job can safely fail at any point.
"""

from collections.abc import Sequence
from functools import cached_property
from typing import NamedTuple
from urllib.parse import quote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import count, desc, row_number
from pyspark.sql.types import StructType

from rillstat.distributed.scratch import broadcast_if_small, materialize
from rillstat.distributed.sieve import BloomFilter
from rillstat.filesystem import create_marker, list_names, total_bytes

# Compact the table once readers would have to open more than this many commit directories.
MAX_CHANGE_SETS = 32
# A keyed table is also rewritten once its change sets exceed both this size and half the snapshot's row count.
MIN_REWRITE_BYTES = 64 * 2**20
# When the change sets exceed this size, reads first find the keys with multiple versions and shuffle only those rows.
MIN_SIFTED_BYTES = 2**20


class _Commit(NamedTuple):
    """A commit log entry. ``kind`` is ``changes``, ``snapshot``, or the number of the first commit it compacts."""

    name: str
    kind: str
    label: str

    @property
    def number(self) -> int:
        return int(self.name.partition("-")[0])

    @property
    def first(self) -> int:
        return int({"snapshot": 0, "changes": self.number}.get(self.kind, self.kind))


class StoredTable:
    """A single-writer table stored under ``path``.

    An instance sees the commits that existed when it was first used, plus its own.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = list(key)
        self.partition_by = list(partition_by)
        self.columns = StructType.fromDDL(schema).names

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame if nothing has been committed."""
        live_commits = self._live_commits()
        if not self.key or len(live_commits) < 2:
            return self._scan(live_commits).selectExpr(*self.columns)
        if (
            sum(
                total_bytes(self.spark, self._folder(commit))
                for commit in live_commits[1:]
            )
            > MIN_SIFTED_BYTES
        ):
            versions = self._scan(live_commits)
            bloom = BloomFilter(_find_duplicate_keys(versions.select(*self.key)))
            return (
                bloom.passed(versions)
                .selectExpr(*self.columns)
                .union(self._newest(bloom.caught(versions)))
            )
        snapshot = self._scan(live_commits[:1])
        changes = self._scan(live_commits[1:])
        return (
            snapshot.join(changes, self.key, "left_anti")
            .selectExpr(*self.columns)
            .union(self._newest(changes))
        )

    def read_matching(self, df: DataFrame) -> DataFrame:
        """Return the current rows of a keyed table that match ``df`` on the key columns it contains.

        Only the matching rows are ranked by version.
        """
        join_keys = [name for name in self.key if name in df.columns]
        return self._newest(
            self._scan(self._live_commits()).join(df, join_keys, "left_semi")
        )

    def sift(
        self, df: DataFrame, key: Sequence[str]
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Split out the rows of ``df`` with possible key conflicts, shuffling only the ``key`` columns.

        Returns the rows whose key is definitely new and unique, the remaining candidate rows, and the current
        rows that share a key with a candidate. ``df`` is scanned several times, so it should be materialized.
        """
        keys = df.select(*key)
        stored = self._scan(self._live_commits())
        existing_keys = stored.select(*key).join(
            broadcast_if_small(keys), keys.columns, "left_semi"
        )
        bloom = BloomFilter(_find_duplicate_keys(keys).union(existing_keys))
        candidates = materialize(bloom.caught(df))
        matches = bloom.caught(stored).join(
            broadcast_if_small(candidates.select(*key)), keys.columns, "left_semi"
        )
        return bloom.passed(df), candidates, self._newest(matches)

    def replace(self, df: DataFrame) -> None:
        """Replace the table's contents with ``df``."""
        self._commit(df, "snapshot", "")

    def add(self, df: DataFrame, label: str = "") -> None:
        """Append ``df``, unless a write with the same non-empty ``label`` has already been committed.

        For a keyed table this is an upsert, and ``df`` must have unique keys.
        """
        if self.has(label):
            return
        self._commit(df, "changes" if self._commits else "snapshot", label)
        if self.key:
            self._drop_superseded()
        else:
            self._merge_recent()

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return bool(label) and quote(label, safe="") in (
            commit.label for commit in self._commits
        )

    def unused_folders(self) -> list[str]:
        """List superseded or uncommitted directories, which a retention job may delete while no other job runs."""
        live = {f"commit={commit.name}" for commit in self._live_commits()}
        return [
            f"{self.path}/data/{name}"
            for name in list_names(self.spark, f"{self.path}/data")
            if name not in live
        ]

    @cached_property
    def _commits(self) -> list[_Commit]:
        markers = list_names(self.spark, f"{self.path}/commits")
        return [
            _Commit(*marker.split("_", 2)) for marker in markers if marker[0].isdigit()
        ]

    def _live_commits(self) -> list[_Commit]:
        live, end = [], len(self._commits)
        while end:
            live.insert(0, self._commits[end - 1])
            end = live[0].first
        return live

    def _drop_superseded(self) -> None:
        snapshot, *changes = self._live_commits()
        is_large = (
            sum(total_bytes(self.spark, self._folder(commit)) for commit in changes)
            > MIN_REWRITE_BYTES
        )
        # Compare row counts, since size on disk depends on row order and the number of files.
        needs_rewrite = (
            is_large
            and 2 * self._scan(changes).count() > self._scan([snapshot]).count()
        )
        if len(changes) >= MAX_CHANGE_SETS or needs_rewrite:
            self.replace(self.read())

    def _merge_recent(self) -> None:
        """Compact recent commits.

        A commit becomes eligible once it is followed by as many writes as it covers, so rows are
        rewritten O(log n) times.
        """
        live = self._live_commits()
        n_writes = len(self._commits)
        eligible = [
            i
            for i, commit in enumerate(live)
            if commit.number - commit.first < n_writes - 1 - commit.number
        ]
        if len(live) > MAX_CHANGE_SETS and eligible:
            self._commit(
                self._scan(live[eligible[0] :]), str(live[eligible[0]].first), ""
            )

    def _folder(self, commit: _Commit) -> str:
        return f"{self.path}/data/commit={commit.name}"

    def _scan(self, commits: Sequence[_Commit]) -> DataFrame:
        schema = f"{self.schema}, commit string"
        if not commits:
            return self.spark.createDataFrame([], schema).limit(0)
        paths = map(self._folder, commits)
        return (
            self.spark.read.schema(schema)
            .option("basePath", f"{self.path}/data")
            .parquet(*paths)
        )

    def _newest(self, versions: DataFrame) -> DataFrame:
        version_rank = row_number().over(
            Window.partitionBy(*self.key).orderBy(desc("commit"))
        )
        return (
            versions.withColumn("_age", version_rank)
            .filter("_age = 1")
            .selectExpr(*self.columns)
        )

    def _commit(self, df: DataFrame, kind: str, label: str) -> None:
        commit = _Commit(
            f"{len(self._commits):010d}-{uuid4().hex}", kind, quote(label, safe="")
        )
        df.selectExpr(*self.columns).write.partitionBy(*self.partition_by).parquet(
            self._folder(commit)
        )
        create_marker(self.spark, f"{self.path}/commits/{'_'.join(commit)}")
        self._commits.append(commit)


def _find_duplicate_keys(keys: DataFrame) -> DataFrame:
    return (
        keys.groupBy(*keys.columns)
        .agg(count("*").alias("_copies"))
        .filter("_copies > 1")
        .drop("_copies")
    )
