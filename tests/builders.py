"""Builders for small synthetic test inputs. Each row specifies only the fields that differ from valid defaults."""

import csv
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from rillstat.schemas import RESULT_FEED_SCHEMA, RESULTS, SITES

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def raw_result(
    result_id: str | None = "r1",
    site: str | None = "A",
    day: str | None = "2020-07-01",
    value: str | None = "1.0",
    *,
    unit: str | None = "mg/l as N",
    limit: str | None = None,
    condition: str | None = None,
    subdivision: str | None = "Groundwater",
    location: str | None = None,
    trip: str | None = "trip",
    comment: str | None = None,
    received: datetime = datetime(2021, 1, 1),
) -> dict:
    return {
        "result_identifier": result_id,
        "activity_identifier": trip,
        "monitoring_location_identifier": site,
        "activity_start_date": day,
        "result_measure_unit_code": unit,
        "result_measure_value": value,
        "detection_limit_measure_value": limit,
        "result_detection_condition_text": condition,
        "activity_media_name": "Water",
        "activity_media_subdivision_name": subdivision,
        "monitoring_location_type_name": location,
        "result_comment_text": comment,
        "received_at": received,
    }


def raw_site(
    site: str | None = "A",
    name: str | None = "Mill Creek",
    lat: str | None = "47.5",
    state: str | None = "53",
    county: str | None = "33",
    huc8: str | None = "01020304",
) -> dict:
    return {
        "monitoring_location_identifier": site,
        "monitoring_location_name": name,
        "latitude_measure": lat,
        "longitude_measure": "-120.25",
        "huc_eight_digit_code": huc8,
        "state_code": state,
        "county_code": county,
        "provider_name": "county lab",
    }


def with_line_numbers(sites: Iterable[dict]) -> list[dict]:
    return [{"line_no": 10 * index, **site} for index, site in enumerate(sites)]


def make_arrow_table(rows: Iterable[Mapping], schema: str) -> pa.Table:
    fields = [
        (name, _ARROW_TYPES[data_type])
        for name, data_type in (column.split() for column in schema.split(","))
    ]
    return pa.Table.from_pylist(list(rows), pa.schema(fields))


def make_df(spark: SparkSession, rows: Iterable[Mapping], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_parquet(path: Path, rows: Iterable[Mapping], schema: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)


def write_csv(
    path: Path, rows: Sequence[Mapping], delimiter: str = ",", line_end: str = "\n"
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(
            file, list(rows[0]), delimiter=delimiter, lineterminator=line_end
        )
        writer.writeheader()
        writer.writerows(rows)


def read_csv_folder(csv_dir: Path, delimiter: str = ",") -> list[dict]:
    """Read the rows of all part files under a directory in path order, without Spark."""
    rows = []
    for part_file in sorted(csv_dir.rglob("part-*")):
        with part_file.open(newline="", encoding="utf-8") as file:
            rows.extend(csv.DictReader(file, delimiter=delimiter))
    return rows


def make_downloads(
    spark: SparkSession, nitrate: Iterable[dict] = (), ortho: Iterable[dict] = ()
) -> dict[str, DataFrame]:
    return {
        "nitrate": make_df(spark, nitrate, RESULT_FEED_SCHEMA),
        "ortho": make_df(spark, ortho, RESULT_FEED_SCHEMA),
    }


def make_reading(
    site: str,
    day: date | None,
    value: float | None,
    limit: float | None = None,
    **overrides,
) -> dict:
    """Build a cleaned result row. Passing ``limit`` makes it a non-detect."""
    return {
        "result_id": "r",
        "site_id": site,
        "sample_date": day,
        "chemical": "nitrate",
        "water_type": "groundwater",
        "is_nondetect": limit is not None,
        "rl_raw": limit,
        "value_std": value if limit is None else limit / 2,
        **overrides,
    }


def make_results_df(spark: SparkSession, readings: Iterable[dict]) -> DataFrame:
    return make_df(spark, readings, RESULTS.schema)


def make_sites_df(spark: SparkSession, sites: Iterable[dict]) -> DataFrame:
    return make_df(spark, sites, SITES.schema)


# One row per cleaning rule, with values that are easy to verify by hand.
EXAMPLE_NITRATE_RESULTS = [
    raw_result("r1", "A", "2020-07-01", "1.0"),
    raw_result("r2", "A", "2020-07-15", "3.0", unit="MG/L AS N"),
    raw_result(
        "r3",
        "B",
        "2020-07-20",
        "7.0",
        limit="0.5",
        condition="Not Detected",
        subdivision=None,
        location="Well",
    ),
    raw_result("r4", "C", "2020-07-21", "5.0", unit="mg/L"),
    raw_result("r5", "A", "2020-07-01", "4.4268", unit="mg/l asNO3"),
    raw_result(
        "r6",
        "B",
        "2020-12-05",
        "0.5",
        condition="Not Detected",
        subdivision="Surface Water",
        location="Spring",
    ),
    raw_result("r7", "B", "bad-date", "9.0"),
    raw_result(
        "r8", "Z", "2020-04-01", "800", unit="ug/l as N", subdivision="Surface Water"
    ),
    raw_result(
        "r9",
        "A",
        "2020-05-01",
        "<0.05",
        limit="0.1",
        condition="Below Limit",
        subdivision="Surface Water",
    ),
    raw_result("r10", "A", "2020-07-01", "2.0", subdivision=None),
    raw_result(None, "A", "2020-07-01", "2.0"),
]
EXAMPLE_ORTHO_RESULTS = [
    raw_result(
        "o1", "A", "2020-07-01", "3.066", unit="mg/l asPO4", subdivision="Surface Water"
    ),
    raw_result(
        "o2",
        "A",
        "2020-07-01",
        "0.25",
        unit="mg/l as P",
        subdivision=None,
        location="Estuary",
    ),
]
EXAMPLE_NITRATE_SITES = [
    raw_site("A", "Mill Creek, North Fork"),
    raw_site("B", None, "bad", "6", None),
]
EXAMPLE_ORTHO_SITES = [
    raw_site("B", "Later name", "46.0", "53", "1"),
    raw_site("C", "Well 3", "48.0", None, None),
    raw_site("D", "Long code", "48.0", "53", "1234"),
    raw_site("D", "Second record", "48.0", "53", "1"),
    raw_site(None, "No id", "48.0", "53", "1"),
]


def write_downloads(data_dir: Path, **overrides: Sequence[dict]) -> str:
    """Write the example rows as four CSV downloads, replacing any datasets given in ``overrides``."""
    defaults = {
        "nitrate_results": EXAMPLE_NITRATE_RESULTS,
        "ortho_results": EXAMPLE_ORTHO_RESULTS,
        "nitrate_sites": EXAMPLE_NITRATE_SITES,
        "ortho_sites": EXAMPLE_ORTHO_SITES,
    }
    for name, rows in (defaults | overrides).items():
        write_csv(data_dir / f"{name}.csv", rows)
    return str(data_dir)
