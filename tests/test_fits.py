"""Tests for models with a unique solution against row-level reference implementations."""

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest

from rillstat.models import censored, lognormal
from rillstat.models.adjusted_index import site_adjusted_index
from rillstat.queries import cleaning, models
from rillstat.schemas import MONTH_KEYS, WATER_KEYS, WATERSHED_KEYS
from tests.builders import make_reading, make_results_df
from tests.comparison import assert_same_rows, connect

normal_cdf = np.vectorize(lambda z: math.erfc(-z / math.sqrt(2)) / 2, otypes=[float])


@pytest.fixture(scope="module", params=["data_dir", "awkward_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def positive(folder) -> pd.DataFrame:
    sql = f"""
        SELECT *, ln(value_std) AS level, is_nondetect AND rl_raw IS NOT NULL AS censored
        FROM ({cleaning.MEASUREMENTS_SQL}) LEFT JOIN ({cleaning.SITES_MASTER_SQL}) USING (site_id) WHERE value_std > 0
    """
    with connect(folder) as connection:
        relation = connection.sql(sql)
        return pd.DataFrame(relation.fetchall(), columns=relation.columns)


def fit_by_expectation_maximization(
    observed: np.ndarray, limits: np.ndarray
) -> tuple[float, float]:
    n = len(observed) + len(limits)
    mu = observed.mean()
    sigma = np.concatenate([observed, limits]).std()
    while True:
        z = (limits - mu) / sigma
        ratio = np.exp(-z * z / 2) / math.sqrt(2 * math.pi) / normal_cdf(z)
        imputed = np.concatenate([observed, mu - sigma * ratio])
        new_mu = imputed.mean()
        new_sigma = math.sqrt(
            imputed.var() + sigma**2 * (1 - z * ratio - ratio**2).sum() / n
        )
        if abs(new_mu - mu) + abs(new_sigma - sigma) < 1e-13:
            return new_mu, new_sigma
        mu, sigma = new_mu, new_sigma


def test_lognormal_fit_and_imputation_match_em_reference(spark, folder, positive):
    fits, imputed = [], []
    for key, month_pdf in positive.groupby(list(MONTH_KEYS)):
        observed = month_pdf[~month_pdf.censored]
        nondetects = month_pdf[month_pdf.censored]
        if observed.value_std.nunique() < 2:
            continue
        mu, sigma = fit_by_expectation_maximization(
            observed.level.to_numpy(), np.log(nondetects.rl_raw.to_numpy())
        )
        mean = math.exp(mu + sigma**2 / 2)
        z = (np.log(nondetects.rl_raw.to_numpy()) - mu) / sigma
        fits.append((*key, len(month_pdf), len(nondetects), math.exp(mu), sigma, mean))
        output_pdf = nondetects[
            ["result_id", "site_id", *WATER_KEYS, "sample_date", "rl_raw", "value_std"]
        ]
        imputed += output_pdf.assign(
            imputed=mean * normal_cdf(z - sigma) / normal_cdf(z)
        ).itertuples(index=False)
    assert_same_rows(models.censored_lognormal_fit(spark, folder), fits)
    assert_same_rows(models.nondetect_imputation(spark, folder), imputed)


@pytest.mark.parametrize("in_memory", [1, 1000])
def test_in_memory_and_distributed_fits_handle_edge_cases(spark, in_memory):
    months = {
        1: ([1.0, 2.0], [0.5] * 60),
        2: ([5.0, 5.000001], [1e-6]),
        3: ([0.1, 0.2, 0.3], [1e9, 1e3]),
        4: ([0.4, 1.1, 3.0, 9.0], np.linspace(0.1, 4, 30).tolist()),
        5: ([2.0, 2.0], [1.0, 3.0]),
        6: ([], [1.0, 3.0]),
    }
    rows = [
        make_reading("A", date(2020, m, 1), value)
        for m, (values, _) in months.items()
        for value in values
    ]
    rows += [
        make_reading("A", date(2020, m, 1), None, limit)
        for m, (_, limits) in months.items()
        for limit in limits
    ]
    expected = [
        (
            date(2020, m, 1),
            len(values) + len(limits),
            len(limits),
            *fit_by_expectation_maximization(np.log(values), np.log(limits)),
        )
        for m, (values, limits) in months.items()
        if len(set(values)) > 1
    ]
    assert_same_rows(
        censored.fit_lognormal(make_results_df(spark, rows), in_memory).drop(
            *WATER_KEYS
        ),
        expected,
    )


def test_truncated_mean_is_bounded_and_monotonic_in_both_tails():
    limits = np.exp(np.linspace(-60, 60, 4001))
    means = lognormal.truncated_mean(limits, np.zeros(1), np.full(1, 0.7))
    assert ((means > 0) & (means < limits)).all() and (np.diff(means) >= 0).all()
    assert means[-1] == pytest.approx(math.exp(0.7**2 / 2), rel=1e-12)


def test_seasonal_trend_matches_least_squares(spark, folder, positive):
    expected = []
    for key, group_pdf in positive.groupby(list(WATERSHED_KEYS)):
        if (
            group_pdf.month_start.nunique() >= 24
            and len({day.month for day in group_pdf.month_start}) >= 6
        ):
            t = np.array(
                [
                    day.year - 2020 + (day.month - 1) / 12
                    for day in group_pdf.month_start
                ]
            )
            design_matrix = np.column_stack(
                [np.ones(len(t)), t, np.sin(2 * np.pi * t), np.cos(2 * np.pi * t)]
            )
            coefficients, (rss,), *_ = np.linalg.lstsq(
                design_matrix, group_pdf.level, rcond=None
            )
            expected.append(
                (*key, len(group_pdf), *coefficients, math.sqrt(rss / len(group_pdf)))
            )
    assert expected
    assert_same_rows(models.seasonal_trend_model(spark, folder), expected)


def test_site_adjusted_index_matches_least_squares(
    spark, folder, positive, like_a_cluster
):
    expected = []
    for key, group_pdf in positive.groupby(list(WATER_KEYS)):
        panel = (
            group_pdf.groupby(["site_id", "month_start"])["level"].mean().reset_index()
        )
        dummies = pd.get_dummies(panel.month_start, dtype=float)
        # In the minimum-norm solution, the effects sum to zero within each connected component.
        effects = np.linalg.lstsq(
            dummies - dummies.groupby(panel.site_id).transform("mean"),
            panel.level,
            rcond=1e-10,
        )[0]
        expected += [
            (*key, month, int(dummies[month].sum()), math.exp(e))
            for month, e in zip(dummies.columns, effects)
        ]
    assert_same_rows(models.site_adjusted_monthly_index(spark, folder), expected)


def test_index_normalizes_disconnected_months_independently(spark):
    panel = [
        ("A", 1, 1.0),
        ("A", 2, 4.0),
        ("B", 2, 100.0),
        ("B", 3, 400.0),
        ("C", 4, 9.0),
        ("C", 5, 1.0),
        ("D", 6, 7.0),
    ]
    index_df = site_adjusted_index(
        make_results_df(
            spark, [make_reading(s, date(2020, m, 1), v) for s, m, v in panel]
        )
    )
    assert [row.month_index for row in sorted(index_df.collect())] == pytest.approx(
        [0.25, 1, 4, 3, 1 / 3, 1]
    )


def test_index_recovers_effects_for_large_sparse_panel(spark):
    rng = np.random.default_rng(3)
    months = [date(1700 + i // 12, 1 + i % 12, 1) for i in range(3000)]
    effects = rng.normal(size=len(months))
    month_order = rng.permutation(len(months))
    rows = [
        make_reading(f"s{site}", months[i], math.exp(effects[i] + site % 7))
        for site, pair in enumerate(zip(month_order, month_order[1:]))
        for i in pair
    ]
    index_rows = sorted(site_adjusted_index(make_results_df(spark, rows)).collect())
    np.testing.assert_allclose(
        [row.month_index for row in index_rows],
        np.exp(effects - effects.mean()),
        rtol=1e-9,
    )
