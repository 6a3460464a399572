import pytest

from rillstat.cli import main
from tests.builders import raw_result, read_csv_folder, write_downloads
from tests.test_warehouse import INVALID_TABLES, write_staged_files

pytestmark = pytest.mark.usefixtures("spark")


def test_load_exits_nonzero_on_rejected_table(tmp_path, capsys):
    input_dir = write_staged_files(tmp_path / "flawed", INVALID_TABLES)
    warehouse_dir = str(tmp_path / "warehouse")
    assert main(["load", input_dir, warehouse_dir]) == 1
    assert "refused" in capsys.readouterr().out
    assert main(["load", input_dir, warehouse_dir, "--quarantine"]) == 0
    assert main(["export", warehouse_dir, str(tmp_path / "exports")]) == 0
    assert [
        row["result_id"]
        for row in read_csv_folder(tmp_path / "exports/results_enriched")
    ] == ["r2"]


def test_prepare_forwards_options_to_job(tmp_path):
    results = [
        raw_result(site=site, day="7/4/2020", value=value)
        for site, value in (("A", "1"), ("B", "9"))
    ]
    input_dir = write_downloads(tmp_path / "in", nitrate_results=results)
    assert (
        main(
            [
                "prepare",
                input_dir,
                str(tmp_path / "out"),
                "--replicates",
                "1",
                "--date-format",
                "M/d/yyyy",
            ]
        )
        == 0
    )
    row = read_csv_folder(tmp_path / "out/agg_month", "\t")[0]
    assert (row["month_start"], row["mean_value"]) == ("2020-07-01", "5.0") and row[
        "ci_low"
    ] == row["ci_high"]


def test_runs_builtin_report_by_name(spark, data_dir, tmp_path):
    assert (
        main(["report", data_dir, str(tmp_path), "--name", "quality.table_counts"]) == 0
    )
    assert spark.read.parquet(str(tmp_path / "table_counts.parquet")).count() == 4
    with pytest.raises(SystemExit):
        main(["report", data_dir, str(tmp_path), "--name", "quality.no_such_report"])


@pytest.mark.parametrize(
    ("name", "outputs"),
    [
        (
            "quality.qa_report",
            "qa_top_orphans qa_duplicate_keys qa_date_range qa_unit_counts qa_nondetect_[rc]*",
        ),
        (
            "warehouse.warehouse_refresh_quarantine",
            "results.parquet quarantine/results.parquet",
        ),
        ("audits.cleaning_funnel", "dropped_results.parquet"),
        ("monthly.approx_site_counts", "site_sketches.parquet"),
        ("places.site_cluster_sample", "sample_results.parquet"),
    ],
)
def test_report_writes_all_outputs_to_output_dir(data_root, tmp_path, name, outputs):
    assert main(["report", f"{data_root}/sf0.001", str(tmp_path), "--name", name]) == 0
    assert all(list(tmp_path.glob(f"{output}/part-*")) for output in outputs.split())
