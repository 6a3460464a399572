"""Tests for the warehouse load and data quality jobs."""

from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from rillstat.queries.quality import qa_report
from rillstat.schemas import TYPED_TABLES
from tests.builders import read_csv_folder, write_csv

MONTHLY_ROW_KEY = {
    "chemical": "nitrate",
    "water_type": "groundwater",
    "month_start": "2020-07-01",
    "metric": "mean",
}
VALID_TABLES = {
    "sites": [
        {"site_id": "A", "site_name": 'tab\tquote"\nbreak'},
        {"site_id": "a"},
        {},
    ],
    "results": [
        {"result_id": "r1", "site_id": "A"},
        {"result_id": "r1", "site_id": "  "},
    ],
    "agg_month": [MONTHLY_ROW_KEY],
    "test_results": [
        {"chemical": "nitrate", "water_type": "groundwater", "test_name": "t" * 100}
    ],
}
INVALID_TABLES = {
    **VALID_TABLES,
    "sites": [{"site_id": "B"}],
    "results": [
        {"result_id": "r2", "site_id": "B"},
        {"result_id": "r3", "site_id": "B", "std_unit": "u" * 51},
    ],
    "agg_month": [
        MONTHLY_ROW_KEY,
        {**MONTHLY_ROW_KEY, "month_start": "2020-07-01 00:00"},
    ],
}


def write_staged_files(staging_dir: Path, rows_by_table: dict) -> str:
    """Write staged TSV files with placeholder headers, since columns are mapped by position."""
    for table in TYPED_TABLES:
        rows = [
            {f"column {i}": row.get(name) for i, name in enumerate(table.names)}
            for row in rows_by_table[table.name]
        ]
        write_csv(staging_dir / f"{table.name}.tsv", rows, "\t")
    return str(staging_dir)


@pytest.mark.usefixtures("like_a_cluster")
def test_quality_reports_are_written_in_sorted_order(spark, awkward_dir, tmp_path):
    qa_report(spark, awkward_dir, str(tmp_path))
    sort_keys = {
        "qa_top_orphans": lambda row: (-int(row["n"]), row["site_id"]),
        "qa_unit_counts": lambda row: (row["chemical"], -int(row["n"])),
        "qa_nondetect_rate": lambda row: -int(row["n"]),
        "qa_nondetect_counts": lambda row: (row["chemical"], row["is_nondetect"]),
    }
    for report_name, sort_key in sort_keys.items():
        rows = read_csv_folder(tmp_path / report_name)
        assert len(rows) > 5 and rows == sorted(rows, key=sort_key)
