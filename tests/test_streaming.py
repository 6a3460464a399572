"""Streaming job tests covering incremental input, restarts and micro-batch replay after a simulated crash."""

from collections.abc import Callable
from datetime import datetime
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from rillstat.distributed import joins
from rillstat.queries import cleaning, exports, monthly
from rillstat.schemas import EXPORT_LAYOUTS, RESULT_FEED_SCHEMA
from rillstat.streaming import results, summaries
from rillstat.streaming.exports import ExportRepairJob
from rillstat.streaming.feeds import read_export_line_stream, read_result_streams
from rillstat.streaming.jobs import StreamJob
from tests.builders import raw_result, read_csv_folder, write_parquet
from tests.comparison import assert_matches_sql, assert_same_rows


def delete_last_commit(job: StreamJob) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = Path(job.output_dir, "checkpoint/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture
def run_in_waves(awkward_dir, tmp_path) -> Callable:
    def run(
        build_job: Callable[[str, str], StreamJob], sort_by: str | None = None
    ) -> StreamJob:
        for run_index in range(3):
            for name in ("nitrate_results", "ortho_results", "export_lines"):
                table = pq.read_table(f"{awkward_dir}/{name}.parquet")
                table = (
                    table.sort_by(sort_by) if sort_by in table.column_names else table
                )
                (tmp_path / "in" / name).mkdir(parents=True, exist_ok=True)
                row_indices = np.array_split(np.arange(len(table)), 3)[run_index]
                pq.write_table(
                    table.take(row_indices),
                    tmp_path / "in" / name / f"{run_index}.parquet",
                )
            job = build_job(str(tmp_path / "in"), str(tmp_path / "out"))
            job.start().awaitTermination()
            if run_index == 1:
                delete_last_commit(job)
        return job

    return run


def test_enrichment_job(spark, awkward_dir, run_in_waves):
    sites_df = cleaning.sites_master(spark, awkward_dir)
    job = run_in_waves(
        lambda in_dir, out_dir: results.build_enrichment_job(
            read_result_streams(spark, in_dir), sites_df, out_dir
        )
    )
    join_sql = f"({cleaning.RESULTS_CLEAN_SQL}) LEFT JOIN ({cleaning.SITES_MASTER_SQL}) USING (site_id)"
    assert_matches_sql(
        job.read(),
        f"SELECT {', '.join(EXPORT_LAYOUTS['results_enriched'])} FROM {join_sql}",
        awkward_dir,
    )


def test_deduplication_job(spark, awkward_dir, run_in_waves):
    job = run_in_waves(
        lambda in_dir, out_dir: results.build_deduplication_job(
            read_result_streams(spark, in_dir), out_dir
        )
    )
    assert_matches_sql(
        job.read(),
        f"SELECT DISTINCT * FROM ({cleaning.RESULTS_CLEAN_SQL})",
        awkward_dir,
    )


def test_duplicates_are_matched_by_parsed_value_and_mostly_dropped_before_shuffle(
    spark, tmp_path
):
    equivalent_rows = [
        raw_result(value="0"),
        raw_result(value="-0.0", comment="resent"),
        raw_result(day="2020-07-01 9:00", value="0e5"),
    ]
    write_parquet(
        tmp_path / "nitrate_results/1.parquet",
        equivalent_rows * 10_000,
        RESULT_FEED_SCHEMA,
    )
    (tmp_path / "ortho_results").mkdir()
    job = results.build_deduplication_job(
        read_result_streams(spark, str(tmp_path)), str(tmp_path / "out")
    )
    query = job.start()
    query.awaitTermination()
    assert job.read().count() == 1
    assert (
        query.lastProgress.stateOperators[0].customMetrics["numDroppedDuplicateRows"]
        < 30
    )


PAIRS_SQL = f"""
    WITH readings AS (FROM ({cleaning.CLASSIFIED_RESULTS_SQL}) WHERE basis = 'elemental' AND value_std IS NOT NULL)
    SELECT site_id, activity_identifier, n.sample_date, n.result_id AS nitrate_id, p.result_id AS ortho_id,
        n.value_std AS nitrate_value, p.value_std AS ortho_value
    FROM readings n JOIN readings p USING (site_id, activity_identifier)
    WHERE n.chemical = 'nitrate' AND p.chemical = 'ortho'
        AND p.received_at BETWEEN n.received_at - INTERVAL 90 DAYS AND n.received_at + INTERVAL 90 DAYS
"""


def test_trip_pairing_job(spark, awkward_dir, run_in_waves, configure):
    configure(
        {
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.shuffle.partitions": "2",
        }
    )
    job = run_in_waves(
        lambda in_dir, out_dir: results.TripPairingJob(
            read_result_streams(spark, in_dir), out_dir
        ),
        sort_by="received_at",
    )
    assert_matches_sql(job.read(), PAIRS_SQL, awkward_dir)


def test_no_pairs_are_lost_when_small_batches_read_newest_data_first(
    spark, data_dir, tmp_path
):
    for chunk_ids in ([3, 2], [1, 0]):
        for name, chunk_id in product(("nitrate_results", "ortho_results"), chunk_ids):
            table = pq.read_table(f"{data_dir}/{name}.parquet").sort_by("received_at")
            (tmp_path / name).mkdir(exist_ok=True)
            pq.write_table(
                table.take(np.array_split(np.arange(len(table)), 4)[chunk_id]),
                tmp_path / name / f"{chunk_id}.parquet",
            )
        job = results.TripPairingJob(
            read_result_streams(spark, str(tmp_path), {"maxBytesPerTrigger": "1"}),
            str(tmp_path / "out"),
        )
        query = job.start()
        query.awaitTermination()
    assert query.lastProgress.batchId == 3
    assert_matches_sql(job.read(), PAIRS_SQL, data_dir)


def test_pairing_waits_for_a_lagging_feed(spark, tmp_path):
    arrival_times = [datetime(year, 1, 1) for year in (1900, 1960, 2020, 2021, 2022)]
    (tmp_path / "ortho_results").mkdir()
    batches = [
        {"nitrate": arrival_times[:4]},
        {"ortho": arrival_times[:4]},
        {"nitrate": arrival_times[4:], "ortho": arrival_times[4:]},
    ]
    for batch_index, batch in enumerate(batches):
        for chemical, times in batch.items():
            rows = [
                raw_result(
                    unit="as N" if chemical == "nitrate" else "as P", received=time
                )
                for time in times
            ]
            write_parquet(
                tmp_path / f"{chemical}_results/{batch_index}.parquet",
                rows,
                RESULT_FEED_SCHEMA,
            )
        job = results.TripPairingJob(
            read_result_streams(spark, str(tmp_path)), str(tmp_path / "out")
        )
        job.start().awaitTermination()
    assert job.read().count() == len(arrival_times)


def test_pairing_splits_skewed_trip_across_tasks(
    spark, tmp_path, monkeypatch, like_a_cluster
):
    monkeypatch.setattr(joins, "BAND_ROWS", 10)
    for chemical, unit in (("nitrate", "as N"), ("ortho", "as P")):
        write_parquet(
            tmp_path / f"{chemical}_results/0.parquet",
            [raw_result(unit=unit)] * 60,
            RESULT_FEED_SCHEMA,
        )
    job = results.TripPairingJob(
        read_result_streams(spark, str(tmp_path)), str(tmp_path / "out")
    )
    job.start().awaitTermination()
    rows_per_task = [
        pq.read_metadata(part_file).num_rows
        for part_file in tmp_path.glob("out/table/data/*/part-*")
    ]
    assert sum(rows_per_task) == 60 * 60 and max(rows_per_task) < 60 * 30


def test_monthly_stats_job(spark, awkward_dir, run_in_waves):
    job = run_in_waves(
        lambda in_dir, out_dir: summaries.MonthlyStatsJob(
            read_result_streams(spark, in_dir), out_dir
        )
    )
    assert_matches_sql(
        job.read(),
        f"SELECT * EXCLUDE (median_value) FROM ({monthly.MONTHLY_ESTIMATES_SQL})",
        awkward_dir,
    )


def test_orphan_monitor_job(spark, awkward_dir, run_in_waves):
    sites_df = cleaning.sites_master(spark, awkward_dir)
    job = run_in_waves(
        lambda in_dir, out_dir: summaries.OrphanMonitorJob(
            read_result_streams(spark, in_dir), sites_df, out_dir
        )
    )
    expected_sql = f"""
        SELECT site_id, count(*) AS n, min(sample_date) AS first_date, max(sample_date) AS last_date
        FROM ({cleaning.RESULTS_CLEAN_SQL}) ANTI JOIN ({cleaning.SITES_MASTER_SQL}) USING (site_id) GROUP BY ALL
    """
    assert_matches_sql(job.read(), expected_sql, awkward_dir)


def test_site_status_job(spark, awkward_dir, run_in_waves):
    job = run_in_waves(
        lambda in_dir, out_dir: summaries.SiteStatusJob(
            read_result_streams(spark, in_dir), out_dir
        )
    )
    expected_sql = f"""
        SELECT site_id, chemical, sum(n)::BIGINT AS n,
            max(sample_date) AS last_date, max_by(peak, sample_date) AS last_value,
            max(sample_date, 2)[2] AS previous_date, max_by(peak, sample_date, 2)[2] AS previous_value
        FROM (
            SELECT site_id, chemical, sample_date, count(*) AS n, max(value_std) AS peak
            FROM ({cleaning.MEASUREMENTS_SQL}) GROUP BY ALL
        )
        GROUP BY ALL
    """
    assert_matches_sql(job.read(), expected_sql, awkward_dir)


def test_export_repair_job(spark, awkward_dir, run_in_waves):
    job = run_in_waves(
        lambda in_dir, out_dir: ExportRepairJob(
            read_export_line_stream(spark, in_dir), out_dir
        )
    )
    counts_sql = f"SELECT file_name, layout, outcome, count(*) AS n FROM ({exports.INSPECTED_LINES_SQL}) GROUP BY ALL"
    assert_matches_sql(job.read(), counts_sql, awkward_dir)
    assert_matches_sql(job.read_quarantine(), exports.EXPORT_REJECTS_SQL, awkward_dir)
    reports = (
        exports.export_repair_enriched,
        exports.export_header_monthly,
        exports.export_header_tests,
    )
    for layout, report in zip(EXPORT_LAYOUTS, reports):
        output_rows = read_csv_folder(Path(job.output_dir, "rows", layout))
        assert_same_rows(
            [row.values() for row in output_rows],
            report(spark, awkward_dir).select(*output_rows[0]),
        )
