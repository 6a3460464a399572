"""Test cleaning against hand-computed values to catch errors shared by the implementation and its reference SQL."""

from datetime import date

import pytest
from rillstat.operators.cleaning import (
    normalize_date_format,
    classify_results,
    clean_results,
    land_results,
)
from rillstat.operators.sites import deduplicate_sites
from rillstat.plans.extracts import quarantine_dropped_results
from rillstat.schemas import SITE_LIST_SCHEMA
from tests import builders
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module")
def landed(spark):
    return land_results(
        builders.make_downloads(
            spark, builders.EXAMPLE_NITRATE_RESULTS, builders.EXAMPLE_ORTHO_RESULTS
        )
    )


@pytest.fixture(scope="module")
def sites(spark):
    site_lists = (builders.EXAMPLE_NITRATE_SITES, builders.EXAMPLE_ORTHO_SITES)
    return deduplicate_sites(
        [
            builders.make_df(
                spark, reversed(builders.with_line_numbers(rows)), SITE_LIST_SCHEMA
            )
            for rows in site_lists
        ]
    )


def test_applies_all_cleaning_rules(landed):
    assert_same_rows(
        clean_results(landed).select(
            "result_id", "water_type", "is_nondetect", "value_std", "std_unit"
        ),
        [
            ("r1", "groundwater", False, 1.0, "mg/L as N"),
            ("r2", "groundwater", False, 3.0, "mg/L as N"),
            ("r3", "groundwater", True, 0.25, "mg/L as N"),
            ("r4", "groundwater", False, None, "mg/L as N"),
            ("r6", "groundwater", True, 0.5, "mg/L as N"),
            ("r7", "groundwater", False, 9.0, "mg/L as N"),
            ("r8", "surface_water", False, 800.0, "mg/L as N"),
            ("r9", "surface_water", False, None, "mg/L as N"),
            ("o2", "surface_water", False, 0.25, "mg/L as P"),
        ],
    )


def test_converts_compound_values_to_elemental_basis(landed):
    compound_df = classify_results(landed).filter("basis = 'compound'")
    assert_same_rows(
        compound_df.select("result_id", "value_std"), [("r5", 1.0), ("o1", 1.0)]
    )


def test_parses_additional_date_format_when_specified(spark):
    expected_dates = {
        " 7/4/2020": date(2020, 7, 4),
        "2020-07-05": date(2020, 7, 5),
        "2/30/2020": None,
        "7/4/2020 noon": None,
    }
    landed = land_results(
        builders.make_downloads(
            spark, [builders.raw_result(text, day=text) for text in expected_dates]
        )
    )
    results = clean_results(normalize_date_format(landed, "M/d/yyyy"))
    assert_same_rows(results.select("result_id", "sample_date"), expected_dates.items())


def test_quarantines_dropped_rows_with_reason(spark, landed, tmp_path):
    counts = quarantine_dropped_results(landed, str(tmp_path))
    assert sum(row.n for row in counts.collect()) == 13
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "dropped_results.parquet")).select(
            "result_identifier", "fate"
        ),
        [
            (None, "missing_id"),
            ("r10", "unknown_water"),
            ("r5", "compound_basis"),
            ("o1", "compound_basis"),
        ],
    )


def test_site_deduplication_takes_all_fields_from_first_record(sites):
    assert_same_rows(
        sites.select("site_id", "site_name", "lat", "state_fips", "county_fips5"),
        [
            ("A", "Mill Creek, North Fork", 47.5, "53", "53033"),
            ("B", None, None, "6", "06000"),
            ("C", "Well 3", 48.0, None, "00000"),
            ("D", "Long code", 48.0, "53", "531234"),
        ],
    )
