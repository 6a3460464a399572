"""Check reports on small synthetic inputs against hand-computed values. Each case covers a tie or a boundary."""

from datetime import date, datetime, timedelta
from math import degrees, sqrt

import pytest

from rillstat.queries import (
    audits,
    exports,
    models,
    monthly,
    places,
    quality,
    seasonal,
    series,
    warehouse,
)
from rillstat.schemas import (
    EXPORT_LINE_SCHEMA,
    RESULT_FEED_SCHEMA,
    SITE_LIST_SCHEMA,
    TYPED_TABLES,
)
from tests.builders import with_line_numbers, raw_result, raw_site, write_parquet
from tests.comparison import assert_same_rows

NITRATE_GROUNDWATER = ("nitrate", "groundwater")
JULY = date(2020, 7, 1)
SUMMER = "2020-07-01"
WINTER = "2020-12-01"
SCHEMAS = {
    **dict.fromkeys(["nitrate_results", "ortho_results"], RESULT_FEED_SCHEMA),
    **dict.fromkeys(["nitrate_sites", "ortho_sites"], SITE_LIST_SCHEMA),
    **{f"stg_{table.name}": table.staged_schema for table in TYPED_TABLES},
    "export_lines": EXPORT_LINE_SCHEMA,
}


@pytest.fixture
def run(spark, tmp_path):
    def run_report(report, nitrate_results=(), **other_tables):
        for name, schema in SCHEMAS.items():
            write_parquet(
                tmp_path / f"{name}.parquet",
                {"nitrate_results": nitrate_results, **other_tables}.get(name, []),
                schema,
            )
        return report(spark, str(tmp_path))

    return run_report


def make_raw_results(site_id, sample_date, *values, **kwargs):
    return [
        raw_result(f"r{value}", site_id, sample_date, str(value), **kwargs)
        for value in values
    ]


def test_site_trends(run):
    # Ten calendar months increase by 2, one decreases and one is unchanged (the lower of its two values is used).
    values_2022 = [(3,)] * 10 + [(0,), (1, 7)]
    rows = [
        row
        for m in range(12)
        for row in make_raw_results("A", f"2020-{m + 1:02}-01", 1)
    ]
    rows += [
        row
        for m in range(12)
        for row in make_raw_results("A", f"2022-{m + 1:02}-01", *values_2022[m])
    ]
    short_series_rows = [
        {**row, "monitoring_location_identifier": "B"} for row in rows[1:]
    ]
    assert_same_rows(
        run(series.site_trends, rows + short_series_rows),
        [("A", "nitrate", 24, 12, 9, 1.0, 8 / sqrt(11))],
    )


def test_site_rolling_year(run):
    rows = (
        make_raw_results("A", "2020-01-31", 1, 3)
        + make_raw_results("A", "2020-12-01", 8)
        + make_raw_results("A", "2021-01-01", 4)
    )
    assert_same_rows(
        run(series.site_rolling_year, rows).drop("site_id", "chemical"),
        [
            (date(2020, 1, 1), 2.0, 2, 2.0, None, None),
            (date(2020, 12, 1), 8.0, 3, 4.0, None, 10),
            (date(2021, 1, 1), 4.0, 2, 6.0, 2.0, 0),
        ],
    )


def test_site_outliers(run):
    values = [1, 1, 1, 1, 2, 2, 3, 3, 3, 3, 12, 12.5]
    rows = make_raw_results("A", SUMMER, *values) + make_raw_results(
        "few", SUMMER, *values[1:]
    )
    rows += make_raw_results("flat", SUMMER, *[1] * 11, 99)
    assert_same_rows(
        run(series.site_outliers, rows),
        [("r12.5", "A", "nitrate", JULY, "mg/l as N", 12.5, 2.0, 1.0)],
    )


def test_nitrate_exceedance_episodes(run):
    values_by_day = {1: (11, 2), 2: (15,), 3: (10,), 4: (10.5, 10.5)}
    rows = [
        row
        for day, values in values_by_day.items()
        for row in make_raw_results("A", f"2020-07-0{day}", *values)
    ]
    july_1, july_2, july_3, july_4 = (date(2020, 7, day) for day in values_by_day)
    expected = [
        ("A", july_1, july_2, 2, 15.0, july_3),
        ("A", july_4, july_4, 1, 10.5, None),
    ]
    assert_same_rows(run(series.nitrate_exceedance_episodes, rows), expected)


def test_nutrient_ratios(run):
    nitrate_rows = make_raw_results("A", SUMMER, 14, 14.014, 0) + make_raw_results(
        "A", WINTER, 5
    )
    ortho_rows = [
        raw_result(unit="as P", limit="6.1948", condition="Not Detected"),
        *make_raw_results("A", WINTER, 0, unit="as P"),
    ]
    assert_same_rows(
        run(series.nutrient_ratios, nitrate_rows, ortho_results=ortho_rows),
        [("A", JULY, 2, 1, 14.007, 3.0974, 10.0, True)],
    )


def test_censored_distribution(run):
    censored_rows = [
        raw_result(limit=limit, condition="Not Detected") for limit in ("2", "9")
    ]
    expected = [
        (*NITRATE_GROUNDWATER, 3.0, 1, 5, 1.0),
        (*NITRATE_GROUNDWATER, 2.0, 2, 4, 0.8),
        (*NITRATE_GROUNDWATER, 1.0, 1, 1, 0.4),
    ]
    assert_same_rows(
        run(
            models.censored_distribution,
            make_raw_results("A", SUMMER, 1, 2, 2, 3) + censored_rows,
        ),
        expected,
    )


def test_county_rollup(run):
    rows = (
        make_raw_results("A", SUMMER, 1, 1)
        + make_raw_results("B", SUMMER, 7)
        + make_raw_results("unlisted", SUMMER, 3)
    )
    rows.append(raw_result(site="C", value=None, condition="Not Detected"))
    sites = with_line_numbers(
        [
            raw_site("A", county="1"),
            raw_site("B", county="2"),
            raw_site("C", county="3"),
        ]
    )
    assert_same_rows(
        run(places.county_rollup, rows, nitrate_sites=sites).drop(
            "chemical", "water_type", "sample_year"
        ),
        [
            ("county", "53", "53001", 2, 1, 0.0, 1.0, 1.0),
            ("county", "53", "53002", 1, 1, 0.0, 7.0, 7.0),
            ("county", None, None, 1, 1, 0.0, 3.0, 3.0),
            ("state", "53", None, 3, 3, 0.25, 3.0, 1.0),
            ("state", None, None, 1, 1, 0.0, 3.0, 3.0),
            ("all", None, None, 4, 4, 0.2, 3.0, 2.0),
        ],
    )


def test_alternate_basis_twins(run):
    compound_rows = [
        raw_result(value="8.8536", unit="mg/l asNO3", trip=trip)
        for trip in ("twinned", "alone", None)
    ]
    rows = compound_rows + [
        raw_result(value="2.1", trip=trip) for trip in ("twinned", None)
    ]
    expected = [
        ("twinned", 1, 2.0, 1, 2.1, False),
        ("alone", 1, 2.0, 0, None, True),
        (None, 1, 2.0, 0, None, True),
    ]
    assert_same_rows(
        run(audits.alternate_basis_twins, rows).drop("chemical", "site_id"), expected
    )


def test_seasonal_site_influence_of_a_fill_value(run):
    rows = (
        make_raw_results("A", SUMMER, 1e20)
        + make_raw_results("B", SUMMER, 3)
        + make_raw_results("B", WINTER, 1)
    )
    expected = [
        (*NITRATE_GROUNDWATER, "A", 1, 0, 5e19, 2.0),
        (*NITRATE_GROUNDWATER, "B", 1, 1, 5e19, None),
    ]
    assert_same_rows(run(seasonal.seasonal_site_influence, rows), expected)


def test_seasonal_test_paired(run):
    rows = (
        make_raw_results("A", "2020-06-01", 2, 4)
        + make_raw_results("A", "2020-02-29", 1)
        + make_raw_results("A", "2020-03-01", 50)
    )
    rows += (
        make_raw_results("B", "2020-08-31", 106)
        + make_raw_results("B", WINTER, 100)
        + make_raw_results("summer only", SUMMER, 9)
    )
    assert_same_rows(
        run(seasonal.seasonal_test_paired, rows),
        [(*NITRATE_GROUNDWATER, 2, 4.0, 4.0, 2.0)],
    )


def test_monthly_cluster_stderr(run):
    rows = (
        make_raw_results("A", SUMMER, 1, 2)
        + make_raw_results("B", "2020-07-31", 6)
        + make_raw_results("A", WINTER, 1, 3)
    )
    expected = [
        (*NITRATE_GROUNDWATER, JULY, 3, 2, 3.0, 2.0),
        (*NITRATE_GROUNDWATER, date(2020, 12, 1), 2, 1, 2.0, None),
    ]
    assert_same_rows(run(monthly.monthly_cluster_stderr, rows), expected)


def test_check_constraints(run):
    sites = [
        {"site_id": "A", "huc8": "😀" * 20},
        {"site_id": "A", "huc8": "9" * 21},
        {"site_id": "a"},
    ]
    sites.append({"site_id": "  ", "huc8": "9" * 21})
    assert_same_rows(
        run(
            warehouse.check_constraints,
            stg_sites=sites,
            stg_results=[{"result_id": "r"}, {"result_id": "r", "site_id": "A"}],
        ),
        [
            ("sites", "required", "site_id", 1),
            ("sites", "repeated_key", "site_id", 2),
            ("sites", "too_wide", "huc8", 1),
            ("results", "required", "site_id", 1),
        ],
    )


def test_orphan_site_matches(run):
    sites = [{"site_id": site} for site in ("WA-1", "WA-2", "wa 2", "--")]
    results = [
        {"result_id": "r", "site_id": site}
        for site in ("WA-1", "wa_1", "wa_1", "WA2", "WA-3", "?")
    ]
    expected = [
        ("wa_1", 2, 1, "WA-1"),
        ("WA2", 1, 2, None),
        ("WA-3", 1, 0, None),
        ("?", 1, 0, None),
    ]
    assert_same_rows(
        run(quality.orphan_site_matches, stg_sites=sites, stg_results=results), expected
    )


def test_export_realigned_rows(run):
    def make_line(line_id, site_name, location_type):
        text = f"r{line_id},A,{site_name},47,-120,h,53,53033,lab,2020-07-01,nitrate,groundwater,{location_type},Water,,0,1,1,mg/L,,"
        return {
            "line_id": line_id,
            "file_name": "f",
            "layout": "results_enriched",
            "sep_name": "comma",
            "line_text": text,
        }

    lines = [
        make_line(1, "Mill", "Well, deep"),
        make_line(2, "Mill, North", "Well, deep"),
        make_line(3, "Mill, North", "Well"),
    ]
    assert_same_rows(
        run(exports.export_realigned_rows, export_lines=lines).select(
            "result_id", "site_name", "lat", "location_type"
        ),
        [("r1", "Mill", "47", "Well, deep"), ("r2", "Mill, North", "47", "Well, deep")],
    )


def test_result_corrections(run):
    resent_at = datetime(2021, 5, 6, 23, 59)
    rows = [
        raw_result("resent"),
        raw_result("resent", value="1", comment="again", received=resent_at),
    ]
    rows += [raw_result("moved"), raw_result("moved", "B", None, received=resent_at)]
    assert_same_rows(
        run(audits.result_corrections, rows),
        [("moved", 2, date(2021, 1, 1), resent_at.date(), "site_id,sample_date")],
    )


def test_reporting_delays(run):
    rows = [
        raw_result(received=datetime(2020, 7, 1, 23) + timedelta(days))
        for days in (30, 31, 365, 366)
    ]
    assert_same_rows(
        run(audits.reporting_delays, rows), [("nitrate", JULY, 4, 0.25, 0.5, 0.75, 366)]
    )


def test_staged_rule_mismatches(run):
    valid_row = {
        "site_id": "A",
        "chemical": "nitrate",
        "unit_raw": "as N",
        "location_type": "Well",
        "std_unit": "mg/L as N",
    }
    valid_row |= {
        "value_raw": "2",
        "value_for_stats": "2",
        "value_std": "2",
        "water_type": "groundwater",
    }
    overrides_by_id = {
        "rounded": {"value_std": "2.00001"},
        "off": {"value_std": "2.0001"},
        "unflagged": {
            "detect_condition": "Not Detected",
            "rl_raw": "4",
            "water_type": None,
        },
    }
    rows = [
        {**valid_row, "result_id": result_id, **overrides}
        for result_id, overrides in overrides_by_id.items()
    ]
    mismatches_df = run(quality.staged_rule_mismatches, stg_results=rows).select(
        "result_id", "differing_columns"
    )
    assert_same_rows(
        mismatches_df, [("off", "value_std"), ("unflagged", "is_nondetect,water_type")]
    )


def test_site_location_problems(run):
    sites = [
        raw_site("pole", lat="90"),
        raw_site("beyond", lat="90.1", huc8=None),
        raw_site("cut", county=None, huc8="1020304"),
    ]
    assert_same_rows(
        run(
            audits.site_location_problems, nitrate_sites=with_line_numbers(sites)
        ).select("site_id", "problem"),
        [
            ("beyond", "no_position"),
            ("beyond", "no_watershed"),
            ("cut", "malformed_watershed"),
            ("cut", "malformed_county"),
        ],
    )


def test_summary_reconciliation(run):
    group_key = dict(zip(("chemical", "water_type"), NITRATE_GROUNDWATER))
    samples = [("2020-07-09", "1"), ("2020-07-10", "3"), ("2020-08-01", "5")]
    results = [
        {
            **group_key,
            "result_id": "r",
            "site_id": "A",
            "sample_date": day,
            "value_std": value,
        }
        for day, value in samples
    ]
    base_row = {
        **group_key,
        "month_start": SUMMER,
        "metric": "mean",
        "n": "2",
        "n_sites": "1",
        "nd_frac": "0",
    }
    summary_rows = [
        {**base_row, "mean_value": "2.000002"},
        {**base_row, "metric": "median", "n": None, "median_value": "2.000003"},
    ]
    summary_rows += [
        {**base_row, "month_start": day, "mean_value": "5"}
        for day in ("2020-08-01", "2020-08-01", "2020-08-02")
    ]
    assert_same_rows(
        run(
            quality.summary_reconciliation,
            stg_results=results,
            stg_agg_month=summary_rows,
        ).drop(*group_key),
        [
            (JULY, "mean", 1, 2.000002, 2.0, "agrees", []),
            (JULY, "median", 1, 2.000003, 2.0, "differs", ["n", "value"]),
            (date(2020, 8, 1), "mean", 2, None, 5.0, "repeated", []),
            (date(2020, 8, 1), "median", 0, None, 5.0, "unstated", []),
            (date(2020, 8, 2), "mean", 1, 5.0, None, "unsupported", []),
        ],
    )


def test_groundwater_surface_pairs(run):
    metres_north = {
        "well": 0,
        "b": 500.2,
        "a": -500.4,
        "edge": 10_000.4,
        "beyond": 10_000.6,
    }
    sites = [
        raw_site(site, lat=str(47 + degrees(metres / 6_371_000)))
        for site, metres in metres_north.items()
    ]
    surface_samples = [
        *(
            ("well", "2020-07-01"),
            ("a", "2020-07-03"),
            ("b", "2020-06-29"),
            ("edge", "2020-07-01"),
        ),
        *(("b", "2021-07-01"), ("a", "2021-07-01")),
        *(("a", "2022-08-01"), ("edge", "2022-07-31")),
        ("beyond", "2023-07-01"),
    ]
    rows = [
        row
        for year in range(2020, 2024)
        for row in make_raw_results("well", f"{year}-07-01", 1, 3)
    ]
    rows += [
        raw_result("r", site, day, "7", subdivision="Surface Water")
        for site, day in surface_samples
    ]
    assert_same_rows(
        run(
            places.groundwater_surface_pairs,
            rows,
            nitrate_sites=with_line_numbers(sites),
        ).drop("chemical", "site_id"),
        [
            (date(2020, 7, 1), 2.0, "b", date(2020, 6, 29), 7.0, 500),
            (date(2021, 7, 1), 2.0, "a", date(2021, 7, 1), 7.0, 500),
            (date(2022, 7, 1), 2.0, "edge", date(2022, 7, 31), 7.0, 10_000),
            (date(2023, 7, 1), 2.0, None, None, None, None),
        ],
    )
