import csv
from datetime import date
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import array, col, struct

from rillstat.functions import arrays, parsing, periods


def evaluate(spark, column_fn, inputs, data_type="string"):
    df = spark.createDataFrame([(value,) for value in inputs], f"x {data_type}")
    return [row[0] for row in df.select(column_fn(col("x"))).collect()]


PARSER_CASES = {
    parsing.parse_number: {
        **{
            " 1.5 ": 1.5,
            "2.9E-2": 0.029,
            ".5": 0.5,
            "5.": 5.0,
            "+7": 7.0,
            "1e308": 1e308,
        },
        **dict.fromkeys(
            [
                "<0.05",
                "1,200",
                "1d",
                "nan",
                "inf",
                "1e999",
                "-1e999",
                "0x1p3",
                "1\n",
                "\t1",
                ".",
                "",
                None,
            ]
        ),
    },
    parsing.parse_scrubbed_number: {
        "NaN": None,
        "NA": None,
        "1E-2": 0.01,
        "1na2": 12.0,
        "nnana3": 3.0,
    },
    parsing.parse_integer: {
        "72": 72,
        " -4 ": -4,
        "+2147483647": 2**31 - 1,
        "2147483648": None,
        "72.0": None,
    },
    parsing.parse_date: {
        **dict.fromkeys(
            ["2020-01-05", " 2020-01-05 ", "2020-01-05 10:00", "2020-01-05Tnoon"],
            date(2020, 1, 5),
        ),
        **dict.fromkeys(
            [
                "2020-02-30",
                "2020",
                "2020-1-5",
                "01/05/2020",
                "0000-01-01",
                "2020-01-05x",
                "",
                None,
            ]
        ),
        "0001-01-01": date(1, 1, 1),
    },
    parsing.parse_flag: {
        "True": True,
        " ND ": True,
        "non-detect": True,
        "0": False,
        "not detected": False,
        None: False,
    },
    parsing.blank_to_null: {"": None, "  ": None, " a ": " a ", "\t": "\t", "NA": "NA"},
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("reader", PARSER_CASES, ids=lambda parser: parser.__name__)
def test_string_parsers(spark, configure, reader, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    cases = PARSER_CASES[reader]
    assert dict(zip(cases, evaluate(spark, reader, cases))) == cases


def test_null_tokens_require_exact_match(spark):
    non_null_values = ["Null", " NA", "na", " "]
    actual = evaluate(
        spark,
        lambda _: parsing.missing_to_null("x"),
        [*non_null_values, *parsing.NULL_TOKENS],
    )
    assert actual == non_null_values + [None] * len(parsing.NULL_TOKENS)


def test_zero_pad_does_not_truncate(spark):
    assert evaluate(spark, lambda x: parsing.zero_pad(x, 3), [None, "7", "1234"]) == [
        "000",
        "007",
        "1234",
    ]


def test_december_maps_to_winter_of_next_year(spark):
    dates = [
        date(2020, 12, 1),
        date(2021, 2, 28),
        date(2021, 3, 1),
        date(2021, 8, 31),
        None,
    ]
    actual = evaluate(
        spark,
        lambda x: struct(periods.season(x), periods.season_year(x)),
        dates,
        "date",
    )
    assert actual == [
        ("winter", 2021),
        ("winter", 2021),
        ("other", 2021),
        ("summer", 2021),
        (None, None),
    ]


def test_percentile_interpolation_matches_numpy(spark):
    samples = [
        [4.0],
        [1.0, 3.0],
        [1.0, 2.0, 7.0],
        sorted(np.random.default_rng(0).normal(size=200).tolist()),
    ]

    def compute_percentiles(sorted_values):
        return array(
            arrays.sorted_percentile(sorted_values, 0.025),
            arrays.sorted_median(sorted_values),
        )

    actual = evaluate(spark, compute_percentiles, [[], *samples], "array<double>")
    assert actual[0] == [None, None]
    np.testing.assert_allclose(
        actual[1:], [np.quantile(sample, [0.025, 0.5]) for sample in samples]
    )
