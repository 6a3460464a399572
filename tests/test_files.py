"""Tests for delimited files, stored tables and checkpoint storage."""

import csv
import io
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import raise_error

from rillstat.distributed import scratch
from rillstat.sources import store
from rillstat.sources.store import StoredTable
from tests.builders import raw_result
from tests.comparison import assert_same_rows

EXTRA_COLUMNS = [
    {"Some.Other/Column": "x"},
    {"": "unnamed", "note": "once", "NOTE": "twice"},
]


@pytest.fixture(params=["whole files", "small blocks"])
def any_block_size(request, configure):
    if request.param == "small blocks":
        configure({"spark.sql.files.maxPartitionBytes": "3000"})


# Synthetic edge cases that two CSV readers could parse differently.
CSV_QUOTING_CASES = [
    ('"Big" Creek,6" pipe', ("Big Creek", '6" pipe')),
    ('"l1\r\nl2","l1\nl2\rl3"', ("l1\r\nl2", "l1\nl2\rl3")),
    (' "late","say ""hi""\r\n\r\n"', (' "late"', 'say "hi"\r\n\r\n')),
    ("short", ("short", None)),
    *[("plain,\\", ("plain", "\\"))] * 12,
]


class TestStoredTable:
    SCHEMA = "id string, value int"

    @pytest.fixture
    def table(self, spark, tmp_path):
        return lambda **options: StoredTable(
            spark, str(tmp_path), self.SCHEMA, **options
        )

    @pytest.fixture
    def rows(self, spark):
        return lambda **values: spark.createDataFrame(list(values.items()), self.SCHEMA)

    def test_starts_empty_and_replace_creates_new_snapshot(self, table, rows):
        assert (
            table().read().dtypes == [("id", "string"), ("value", "int")]
            and table().read().isEmpty()
        )
        table().replace(rows(a=1, b=2))
        snapshot_df = table().read()
        table().replace(rows(c=3))
        assert_same_rows(table().read(), [("c", 3)])
        assert_same_rows(snapshot_df, [("a", 1), ("b", 2)])
        assert len(table().unused_folders()) == 1

    def test_add_is_idempotent_for_non_empty_labels(self, table, rows):
        for label in ("2025/01_a: b", "2025/01_a: b", "other", "", ""):
            table().add(rows(a=1), label)
        assert table().read().count() == 4

    def test_failed_write_leaves_table_unchanged(self, table, rows):
        table().replace(rows(a=1))
        with pytest.raises(Exception, match="lost on purpose"):
            table().add(
                rows(b=2).withColumn(
                    "value", raise_error("lost on purpose").cast("int")
                ),
                "first try",
            )
        assert not table().has("first try")
        assert_same_rows(table().read(), [("a", 1)])

    def test_upserts_by_key_across_compaction(self, table, rows, monkeypatch):
        monkeypatch.setattr(store, "MAX_CHANGE_SETS", 3)
        expected = {}
        for i, change in enumerate(
            [{"a": 1, "b": 1}, {"b": 2}, {"b": None, "c": 3}, {"a": 4}, {"c": 5}]
        ):
            table(key=["id"]).add(rows(**change), f"change {i}")
            expected |= change
            assert_same_rows(table(key=["id"]).read(), expected.items())
        assert len(table().unused_folders()) == 4 and table().has("change 0")

    def test_appends_are_compacted_incrementally(self, table, spark, monkeypatch):
        monkeypatch.setattr(store, "MAX_CHANGE_SETS", 3)
        for i in range(12):
            table().add(spark.sql(f"SELECT 'a' AS id, {i} AS value"), f"batch {i}")
        assert_same_rows(table().read(), [("a", i) for i in range(12)])
        assert (
            1
            < len({path.rpartition("/")[0] for path in table().read().inputFiles()})
            <= 4
        )
        assert table().has("batch 0")


def test_materialize_writes_under_checkpoint_root(spark):
    (path,) = scratch.materialize(spark.range(3).coalesce(1)).inputFiles()
    assert scratch.get_checkpoint_root(spark).removeprefix("file:") in path


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_root(
            SimpleNamespace(conf={}, sparkContext=spark_context)
        )
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "/shared/"}, sparkContext=spark_context
    )
    assert scratch.get_checkpoint_root(configured_session) == "/shared"
