from collections import defaultdict
from random import Random
from statistics import median, median_low

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from rillstat.distributed.medians import aggregate_with_median, weighted_medians
from rillstat.distributed.ordering import SLICE, GroupOrder
from rillstat.operators.monthly import summarize_groups_with_median
from tests.comparison import assert_same_rows

RNG = Random(5)
GROUPS = {
    "spread": [RNG.gauss(0, 1) for _ in range(3000)],
    "tied": [RNG.choice([0.05, 0.05, 0.1, -0.0, 0.0]) for _ in range(501)],
    "split evenly": [1.0] * 50 + [9.0] * 50,
    "mostly null": [None] * 200 + [2.0, 5.0],
    "only null": [None] * 100,
    "single": [3.0],
    "pair": [1.0, 2.0],
    None: [float(i) for i in range(100)],
}


@pytest.fixture
def rows(spark, like_a_cluster):
    return spark.createDataFrame(
        [(k, v) for k, values in GROUPS.items() for v in values],
        "key string, value double",
    )


@pytest.mark.parametrize("lower", [False, True])
@pytest.mark.parametrize("in_memory", [0, 20, 10_000])
def test_medians_are_exact_for_any_in_memory_threshold(rows, in_memory, lower):
    non_null = {
        key: [v for v in values if v is not None] for key, values in GROUPS.items()
    }
    median_fn = median_low if lower else median
    actual_df = aggregate_with_median(
        rows, ["key"], "value", count("*"), lower=lower, in_memory=in_memory
    )
    assert_same_rows(
        actual_df,
        [(k, len(GROUPS[k]), median_fn(v) if v else None) for k, v in non_null.items()],
        tolerance=0,
    )


def test_large_group_median_without_other_aggregates(rows):
    actual_df = aggregate_with_median(
        rows.filter("key IN ('pair', 'only null')"), ["key"], "value", in_memory=1
    )
    assert_same_rows(actual_df, [("pair", 1.5), ("only null", None)])


def test_weighted_median_treats_weights_as_frequencies(spark, like_a_cluster):
    weighted_rows = [
        (RNG.randrange(40), float(RNG.randrange(6)), RNG.randint(1, 3))
        for _ in range(150)
    ]
    expanded_values = defaultdict(list)
    for key, value, weight in weighted_rows:
        expanded_values[key] += [value] * weight
    df = spark.createDataFrame(weighted_rows, "key int, value double, weight int")
    assert_same_rows(
        weighted_medians(df, ["key"], "value", col("weight")),
        [(k, median(v)) for k, v in expanded_values.items()],
    )


def test_large_group_gets_consecutive_row_numbers_across_slices(rows):
    distinct_df = rows.dropna(subset="value").distinct()
    order = GroupOrder(["key"], desc("value"))
    max_slice_size = (
        order.slice(distinct_df).groupBy(SLICE).count().agg(F.max("count")).first()[0]
    )
    assert max_slice_size < len(GROUPS["spread"]) / 2

    sorted_groups = {
        key: sorted(set(values) - {None}, reverse=True)
        for key, values in GROUPS.items()
    }
    expected = [
        (key, value, i, len(values))
        for key, values in sorted_groups.items()
        for i, value in enumerate(values)
    ]
    assert_same_rows(
        order.number(distinct_df, "index", "size").select(
            "key", "value", "index", "size"
        ),
        expected,
    )


@pytest.mark.parametrize("in_memory", [20, 10_000])
def test_group_summary_statistics_match_reference(rows, in_memory):
    readings_df = rows.selectExpr(
        "key",
        "value AS value_std",
        "string(value IS NULL) AS site_id",
        "value IS NULL AS is_nondetect",
    )
    non_null = {
        key: [v for v in values if v is not None] for key, values in GROUPS.items()
    }
    expected = [
        (
            key,
            len(v),
            1 + (None in GROUPS[key]),
            1 - len(v) / len(GROUPS[key]),
            sum(v) / len(v),
            median(v),
        )
        for key, v in non_null.items()
        if v
    ]
    assert_same_rows(
        summarize_groups_with_median(readings_df, ["key"], in_memory), expected
    )
