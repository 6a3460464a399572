"""Tests for physical plan properties that only affect performance at scale."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, xxhash64

from rillstat.distributed import scratch
from rillstat.distributed.joins import lookup_join
from rillstat.operators.cleaning import filter_measurements
from rillstat.queries import audits, cleaning, exports, places, quality


@pytest.fixture
def plan_of(capsys, configure):
    configure(
        {
            "spark.sql.maxMetadataStringLength": "5000",
            "spark.sql.debug.maxToStringFields": "500",
        }
    )

    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def get_scanned_columns(plan: str) -> set[str]:
    return {
        field.split(":")[0]
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
        for field in schema.split(",")
    }


@pytest.mark.parametrize(
    "report", [cleaning.results_clean, exports.export_repair_enriched]
)
def test_row_level_transforms_avoid_shuffles_and_python_udfs(
    spark, data_dir, plan_of, report
):
    assert not re.search("Exchange|Python|Arrow", plan_of(report(spark, data_dir)))


def test_scans_prune_unused_columns(spark, data_dir, plan_of):
    assert get_scanned_columns(plan_of(quality.qa_date_range(spark, data_dir))) == {
        "result_id",
        "site_id",
        "sample_date",
    }
    unused_columns = {
        "result_comment_text",
        "result_measure_value",
        "activity_start_date",
        "latitude_measure",
    }
    assert (
        not get_scanned_columns(plan_of(audits.water_type_conflicts(spark, data_dir)))
        & unused_columns
    )


def test_layout_filter_is_pushed_down_and_lines_are_split_once(
    spark, data_dir, plan_of
):
    plan = plan_of(exports.export_header_tests(spark, data_dir))
    assert "EqualTo(layout,test_results)" in plan
    assert plan.count("zip_with") == len(["tab", "comma"])


def test_filters_do_not_duplicate_parsing_expressions(spark, data_dir, plan_of):
    measurements_df = filter_measurements(
        cleaning.nitrate_results_clean(spark, data_dir)
    )
    assert plan_of(measurements_df).count("(?!0000)") == 1


def test_top_sites_applies_group_limit_before_shuffle(spark, data_dir, plan_of):
    assert re.search(
        r"WindowGroupLimit .* 5, Partial",
        plan_of(places.watershed_top_sites(spark, data_dir)),
    )


@pytest.mark.parametrize("stored", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_lookup_join_splits_skewed_partitions_without_broadcast(
    spark, configure, monkeypatch, plan_of, how, stored
):
    monkeypatch.setattr(scratch, "BROADCAST_BYTES", 0)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(0, 90_000, 1, 8).select(
        expr("if(id % 3 = 0, 0, id % 3001) AS site"), xxhash64("id")
    )
    lookup_df = skewed_df.groupBy("site").count()
    joined_df = lookup_join(
        skewed_df,
        scratch.materialize_for_join(lookup_df) if stored else lookup_df,
        ["site"],
        how,
    )
    joined_df.collect()
    assert "skew=true" in plan_of(joined_df)


@pytest.mark.parametrize("threshold", ["-1", "10m"])
@pytest.mark.parametrize(
    ("rows", "width", "broadcast"),
    [(10, 1, True), (50_000, 1, False), (10, 4000, False)],
)
def test_broadcast_depends_only_on_measured_size(
    spark, configure, monkeypatch, plan_of, rows, width, broadcast, threshold
):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    monkeypatch.setattr(scratch, "BROADCAST_BYTES", 20_000)
    lookup_df = scratch.materialize_for_join(
        spark.range(rows).withColumn("name", lit("n" * width))
    )
    assert (
        "BroadcastHashJoin" in plan_of(lookup_join(spark.range(100), lookup_df, ["id"]))
    ) == broadcast
