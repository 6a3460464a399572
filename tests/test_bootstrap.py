"""Compare the distributed bootstrap with a reference implementation that materializes every resample."""

from dataclasses import replace
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import every

from rillstat.queries import cleaning, monthly, places
from rillstat.queries import seasonal as seasonal_reports
from rillstat.schemas import MONTH_KEYS, WATER_KEYS, WATERSHED_KEYS
from tests.comparison import assert_same_rows, connect

JULY, JANUARY = date(2020, 7, 1), date(2020, 1, 1)


@pytest.fixture(scope="module")
def measured(data_dir) -> pd.DataFrame:
    sql = f"SELECT * FROM ({cleaning.MEASUREMENTS_SQL}) LEFT JOIN ({cleaning.SITES_MASTER_SQL}) USING (site_id)"
    with connect(data_dir) as connection:
        return connection.sql(sql).df(date_as_object=True)


@pytest.fixture(scope="module")
def uneven() -> pd.DataFrame:
    """Return skewed data: a many-site group with one high-volume site, a single-site group and a small group."""
    rng = np.random.default_rng(2)
    rows = [
        ("many", f"s{rng.integers(45):02d}", round(rng.lognormal(), 1))
        for _ in range(400)
    ]
    rows += [("many", "s07", rng.normal(3)) for _ in range(300)]
    rows += [("one", "s00", float(i % 20)) for i in range(50)] + [
        ("few", "s00", 1.0),
        ("few", "s01", -4.0),
    ]
    return pd.DataFrame(rows, columns=["key", "site_id", "value_std"])


def reference_resamples(
    group: pd.DataFrame, count_repeats: bool = True, n_replicates: int = 8000
) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(len(group))
    site_idx = pd.factorize(group.site_id, sort=True)[0]
    values = group.value_std.to_numpy()
    weights = rng.multinomial(
        site_idx.max() + 1,
        np.full(site_idx.max() + 1, 1 / (site_idx.max() + 1)),
        n_replicates,
    )
    resamples = [
        np.sort(np.repeat(values, w[site_idx]))
        for w in (weights if count_repeats else np.sign(weights))
    ]
    medians = [
        (sample[(len(sample) - 1) // 2] + sample[len(sample) // 2]) / 2
        for sample in resamples
    ]
    return {
        "mean": np.array([sample.sum() / len(sample) for sample in resamples]),
        "median": np.array(medians),
    }


def assert_plausible_interval(row, replicates: np.ndarray) -> None:
    p1, p5, p95, p99 = np.percentile(replicates, [1, 5, 95, 99])
    assert (
        p1 - 1e-9 <= row.ci_low <= p5 + 1e-9 and p95 - 1e-9 <= row.ci_high <= p99 + 1e-9
    ), row


def assert_plausible_test(
    row, group: pd.DataFrame, count_repeats: bool = False
) -> None:
    summer = group[group.season == "summer"]
    winter = group[group.season == "winter"]
    assert (row.n_a, row.n_b) == (len(summer), len(winter))
    assert row.effect == pytest.approx(
        summer.value_std.mean() - winter.value_std.mean()
    )
    means_a, means_b = (
        reference_resamples(arm, count_repeats)["mean"] for arm in (summer, winter)
    )
    effects = (means_a - means_b[::-1]).round(12)
    assert_plausible_interval(row, effects)
    p_value = 2 * min((effects <= 0).mean(), (effects >= 0).mean())
    assert row.p_value == pytest.approx(p_value, abs=0.01 + 0.16 * p_value**0.5)


def test_monthly_summary_and_replicates_match_reference(spark, data_dir, measured):
    summary = (
        monthly.agg_month(spark, data_dir)
        .toPandas()
        .set_index([*MONTH_KEYS, "metric"])
        .sort_index()
    )
    estimates = summary.xs("mean", level="metric").assign(
        median_value=summary.xs("median", level="metric").median_value
    )
    with connect(data_dir) as connection:
        expected = connection.sql(monthly.MONTHLY_ESTIMATES_SQL).fetchall()
    assert_same_rows(
        estimates.drop(columns=["ci_low", "ci_high"])
        .reset_index()
        .itertuples(index=False),
        expected,
    )

    replicates_by_key = (
        monthly.monthly_replicates(spark, data_dir)
        .toArrow()
        .to_pandas()
        .groupby(list(MONTH_KEYS))
    )
    for i, (key, group) in enumerate(measured.groupby(list(MONTH_KEYS))):
        replicates = replicates_by_key.get_group(key)
        n_sites = group.site_id.nunique()
        assert (
            sorted(replicates.replicate) == list(range(2000))
            and (replicates.n_draws == n_sites).all()
        )
        assert (
            abs(replicates.n_values.mean() - len(group))
            <= 6 * replicates.n_values.sem() + 1e-9
        )
        assert (
            abs(
                replicates.n_distinct.mean()
                - n_sites * (1 - (1 - 1 / n_sites) ** n_sites)
            )
            <= 6 * replicates.n_distinct.sem() + 1e-9
        )
        reference = reference_resamples(group) if i % 12 == 0 else {}
        for metric in ("mean", "median"):
            row = summary.loc[(*key, metric)]
            assert (row.ci_low, row.ci_high) == pytest.approx(
                np.percentile(replicates[f"{metric}_value"], [2.5, 97.5])
            )
            if reference:
                assert_plausible_interval(row, reference[metric])


def test_watershed_annual_intervals_match_reference(spark, data_dir, measured):
    keys = [*WATERSHED_KEYS, "sample_year"]
    actual = {
        tuple(row[:5]): row
        for row in places.watershed_annual_intervals(spark, data_dir).collect()
    }
    assert len(actual) == 2 * measured.groupby(keys).ngroups
    for i, (key, group) in enumerate(measured.groupby(keys)):
        reference = reference_resamples(group) if i % 25 == 0 else {}
        for metric in ("mean", "median"):
            row = actual[(*key, metric)]
            assert (row.n, row.n_sites) == (len(group), group.site_id.nunique())
            assert row.estimate == pytest.approx(group.value_std.agg(metric))
            if row.n_sites == 1:
                assert row.ci_low == row.ci_high == row.estimate
            if reference:
                assert_plausible_interval(row, reference[metric])


@pytest.mark.parametrize("count_repeats", [False, True])
def test_seasonal_tests_match_reference(spark, data_dir, measured, count_repeats):
    report = (
        seasonal_reports.seasonal_test_weighted
        if count_repeats
        else seasonal_reports.seasonal_test
    )
    results = report(spark, data_dir).collect()
    groups = measured.groupby(list(WATER_KEYS))
    assert len(results) == groups.ngroups
    for row in results:
        assert row.test_name == "summer_vs_winter_mean" + "_weighted" * count_repeats
        assert_plausible_test(row, groups.get_group(row[:2]), count_repeats)


def test_colocated_sites_are_resampled_as_one_cluster(spark, data_dir, measured):
    location_by_site = dict(
        places.colocated_site_groups(spark, data_dir).drop("group_size").collect()
    )
    groups = measured.assign(
        site_id=measured.site_id.map(location_by_site).fillna(measured.site_id)
    ).groupby(list(WATER_KEYS))
    results = seasonal_reports.seasonal_test_by_location(spark, data_dir).collect()
    assert len(results) == groups.ngroups
    for row in results:
        assert_plausible_test(row, groups.get_group(row[:2]), count_repeats=True)


def test_seasonal_replicates_reproduce_reported_intervals(spark, data_dir, measured):
    replicates_by_key = (
        seasonal_reports.seasonal_replicates(spark, data_dir)
        .toPandas()
        .groupby(list(WATER_KEYS))
    )
    site_counts = measured.groupby([*WATER_KEYS, "season"]).site_id.nunique()
    for row in seasonal_reports.seasonal_test(spark, data_dir).collect():
        replicates = replicates_by_key.get_group(row[:2])
        assert sorted(replicates.replicate) == list(range(2000))
        np.testing.assert_allclose(
            replicates.effect, replicates.mean_a - replicates.mean_b
        )
        assert (row.ci_low, row.ci_high) == pytest.approx(
            np.percentile(replicates.effect, [2.5, 97.5])
        )
        assert abs(replicates.kept_a.corr(replicates.kept_b)) < 0.1
        for arm, season in (("a", "summer"), ("b", "winter")):
            n_sites = site_counts[(*row[:2], season)]
            n_distinct = replicates[f"kept_{arm}"]
            assert (replicates[f"sites_{arm}"] == n_sites).all()
            assert (
                abs(n_distinct.mean() - n_sites * (1 - (1 - 1 / n_sites) ** n_sites))
                < 6 * n_distinct.sem()
            )


def test_watershed_tests_and_false_discovery_rates(spark, data_dir, measured):
    results = sorted(
        seasonal_reports.seasonal_test_by_watershed(spark, data_dir).collect()
    )
    site_counts = (
        measured.groupby([*WATERSHED_KEYS, "season"]).site_id.nunique().unstack()
    )
    assert [row[:3] for row in results] == sorted(
        site_counts.index[(site_counts.summer >= 2) & (site_counts.winter >= 2)]
    )
    for row in results[::5]:
        assert_plausible_test(
            row, measured.groupby(list(WATERSHED_KEYS)).get_group(row[:3])
        )
    ranked = list(enumerate(sorted(row.p_value for row in results), start=1))
    for row in results:
        assert row.q_value == pytest.approx(
            min(1, *(p * len(results) / rank for rank, p in ranked if p >= row.p_value))
        )


def test_all_intervals_converge_without_replicate_limit(spark, data_dir):
    assert (
        monthly.monthly_intervals_until_stable(spark, data_dir)
        .agg(every("stable"))
        .first()[0]
    )
