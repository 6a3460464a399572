"""Integration tests for jobs that ingest raw downloads from disk."""

import pytest
from rillstat.plans.screening import validate_and_ingest_downloads
from tests.builders import EXAMPLE_NITRATE_RESULTS, raw_result, write_csv
from tests.comparison import assert_same_rows

# Synthetic name containing characters that file formats could mishandle.
SPECIAL_CHARS_NAME = ' Mill "Creek",\tNorth\\Fork\r\né '


def test_ingests_only_valid_files(spark, tmp_path):
    row = {
        "ResultIdentifier": "r",
        "MonitoringLocationIdentifier": "A",
        "ActivityStartDate": "NA",
    }
    row |= {
        "ResultMeasureValue": "1",
        "detection_limit_measure_value": "",
        "ResultCommentText": "a\r\nb",
    }
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    write_csv(input_dir / "nitrate_results/sound.csv", [row] * 2, line_end="\r\n")
    write_csv(
        input_dir / "nitrate_results/_reordered.csv", [dict(reversed(row.items()))]
    )
    (input_dir / "nitrate_results/shifted.csv").write_text(
        ",".join(row) + "\nr,A,,1,,fine\nr,A,,1,200,,late,\n"
    )
    (input_dir / "nitrate_results/empty.csv").touch()
    write_csv(input_dir / "ortho_results.csv", [{"ResultIdentifier": "r"}])
    assert_same_rows(
        validate_and_ingest_downloads(
            spark, str(input_dir), str(output_dir)
        ).selectExpr("* EXCEPT (problem)", "left(problem, 8)"),
        [
            ("nitrate", "sound.csv", 2, 0, 6, "landed", 2, 14, None),
            ("nitrate", "_reordered.csv", 1, 0, 6, "landed", 1, 7, None),
            ("nitrate", "shifted.csv", 2, 1, 8, "refused", 0, 0, "has a re"),
            ("nitrate", "empty.csv", 0, 0, 0, "refused", 0, 0, "is empty"),
            ("ortho", "ortho_results.csv", 1, 0, 1, "refused", 0, 0, "lacks re"),
        ],
    )
    overlong_df = spark.read.parquet(
        str(output_dir / "overlong_records.parquet")
    ).select("file_name", "n_fields", "n_expected")
    assert overlong_df.collect() == [("shifted.csv", 8, 6)]
    ingested_df = spark.read.parquet(str(output_dir / "landed_results.parquet")).select(
        "result_identifier", "result_comment_text"
    )
    assert ingested_df.collect() == [("r", "a\r\nb")] * 3
