import re
from datetime import date, datetime

import pytest

from rillstat.distributed.scratch import materialize
from rillstat.operators.monthly import estimate_months
from rillstat.plans import deliveries
from rillstat.plans.deliveries import LatestResults, MonthlySummary
from rillstat.plans.history import ResultHistory
from rillstat.sources import store
from tests.builders import make_downloads, raw_result
from tests.comparison import assert_same_rows

EARLY = datetime(2021, 1, 1)
LATE = datetime(2022, 1, 1)


@pytest.mark.parametrize("order", [(0, 1, 0), (1, 1, 0)])
def test_merge_keeps_latest_version_regardless_of_batch_order(spark, tmp_path, order):
    initial = [
        raw_result(key, value="1", received=EARLY)
        for key in ("corrected", "emptied", "moved", "kept", "tied")
    ]
    updates = [
        raw_result("corrected", value="0.5", received=LATE),
        raw_result("emptied", value=None, received=LATE),
        raw_result("kept", subdivision="Effluent", received=LATE),
        raw_result("tied", value=None, received=EARLY),
        *[raw_result("new", value="4", received=LATE)] * 3,
    ]
    batches = [
        make_downloads(spark, initial),
        make_downloads(
            spark, updates, [raw_result("moved", "B", unit="as P", received=LATE)]
        ),
    ]
    for batch_index in order:
        LatestResults(spark, str(tmp_path)).merge(batches[batch_index])
    assert_same_rows(
        LatestResults(spark, str(tmp_path))
        .read()
        .select("result_id", "site_id", "chemical", "value_std"),
        [
            ("corrected", "A", "nitrate", 0.5),
            ("emptied", "A", "nitrate", None),
            ("moved", "B", "ortho", 1.0),
            ("kept", "A", "nitrate", 1.0),
            ("tied", "A", "nitrate", 1.0),
            ("new", "A", "nitrate", 4.0),
        ],
    )


def test_small_merge_prunes_columns_and_filters_to_incoming_ids(
    spark, tmp_path, monkeypatch, capsys
):
    table = LatestResults(spark, str(tmp_path))
    table.merge(make_downloads(spark, [raw_result(f"r{i}") for i in range(500)]))
    monkeypatch.setattr(
        deliveries, "materialize", lambda df: df.explain() or materialize(df)
    )
    table.merge(make_downloads(spark, [raw_result("r7", value="2", received=LATE)]))
    semi_join_scan_pattern = r"BroadcastHashJoin .*LeftSemi.*\n(?:.*(?:Filter|Project) .*\n)*.*FileScan .*commit.*"
    assert re.search(
        semi_join_scan_pattern + "struct<result_id:string,received_at:timestamp_ntz>",
        capsys.readouterr().out,
    )
    assert spark.read.parquet(f"{tmp_path}/data").count() == 501


def test_compaction_drops_superseded_versions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "MIN_REWRITE_BYTES", 0)
    table = LatestResults(spark, str(tmp_path))
    for value, received_at in (("1", EARLY), ("2", LATE)):
        table.merge(
            make_downloads(
                spark,
                [
                    raw_result(f"r{i}", value=value, received=received_at)
                    for i in range(9)
                ],
            )
        )
    assert (
        spark.read.parquet(*table.read().inputFiles()).select("value_std").collect()
        == [(2.0,)] * 9
    )


@pytest.mark.parametrize("in_memory", [100, 1])
def test_history_inserts_late_arriving_version_between_existing_versions(
    spark, tmp_path, in_memory
):
    mid_time = datetime(2021, 6, 1)
    resent_rows = [
        raw_result(value=value, received=time)
        for value, time in (("0", EARLY), ("-0.0", LATE))
    ]
    late_rows = [
        raw_result(value="5", received=mid_time),
        raw_result(value="4", received=mid_time),
        raw_result("other"),
    ]
    columns = ["result_id", "version_no", "value_std", "valid_from", "valid_to"]
    history = ResultHistory(spark, str(tmp_path), in_memory)
    history.merge(make_downloads(spark, resent_rows))
    assert_same_rows(history.read().select(columns), [("r1", 1, 0.0, EARLY, None)])

    history = ResultHistory(spark, str(tmp_path), in_memory)
    history.merge(make_downloads(spark, late_rows + resent_rows[:1]))
    versions = [
        ("r1", 1, 0.0, EARLY, mid_time),
        ("r1", 2, 5.0, mid_time, LATE),
        ("r1", 3, 0.0, LATE, None),
    ]
    assert_same_rows(
        history.read().select(columns), [*versions, ("other", 1, 1.0, EARLY, None)]
    )
    assert_same_rows(
        history.as_of(mid_time).select("result_id", "value_std"),
        [("r1", 5.0), ("other", 1.0)],
    )


def test_summary_update_is_incremental_and_idempotent(spark, tmp_path, monkeypatch):
    history = [
        raw_result(day=f"2020-0{month}-09", value=value)
        for month, value in ((1, "1"), (2, "2"), (3, "3"), (4, None))
    ]
    new_values = [(2, "4"), (3, None), (4, "7"), (5, None)]
    batch = make_downloads(
        spark,
        [
            *(raw_result("r", "B", f"2020-0{m}-09", value) for m, value in new_values),
            raw_result(day=None),
        ],
    )
    MonthlySummary(spark, str(tmp_path)).apply(
        make_downloads(spark, history), "history"
    )

    def raise_interrupt(_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(deliveries, "estimate_months", raise_interrupt)
        MonthlySummary(spark, str(tmp_path)).apply(batch, "spring")
    for _ in range(2):
        MonthlySummary(spark, str(tmp_path)).apply(batch, "spring")

    summary_df = MonthlySummary(spark, str(tmp_path)).read("spring")
    assert_same_rows(
        summary_df.select("month_start", "n", "n_sites", "median_value", "change_kind"),
        [
            (date(2020, 1, 1), 1, 1, 1.0, "unchanged"),
            (date(2020, 2, 1), 2, 2, 3.0, "updated"),
            (date(2020, 3, 1), 1, 2, 3.0, "updated"),
            (date(2020, 4, 1), 1, 2, 7.0, "inserted"),
        ],
    )


def test_summary_update_prunes_partitions_and_pushes_down_month_filter(
    spark, tmp_path, monkeypatch, configure, capsys
):
    configure({"spark.sql.maxMetadataStringLength": "5000"})
    summary = MonthlySummary(spark, str(tmp_path))
    summary.apply(
        make_downloads(
            spark, [raw_result(day="2018-03-01"), raw_result(day="2020-07-01")]
        ),
        "history",
    )

    def explain_and_estimate(results_df):
        results_df.explain()
        return estimate_months(results_df)

    monkeypatch.setattr(deliveries, "estimate_months", explain_and_estimate)
    summary.apply(make_downloads(spark, [raw_result(day="2020-07-09")]), "summer")
    plan = capsys.readouterr().out
    assert (
        re.search(r"PartitionFilters: [^]]*= 2020", plan)
        and "EqualTo(month_start,2020-07-01)" in plan
    )
