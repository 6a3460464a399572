import math
from collections import Counter

import numpy as np
import pytest

from rillstat.operators.sampling import sample_sites_by_watershed
from rillstat.operators.sketches import BOX_PLOT_PERCENTILES, estimate_distinct_sites
from rillstat.queries import cleaning, monthly, places
from tests.builders import make_reading, make_results_df, make_sites_df
from tests.comparison import assert_matches_sql, assert_same_rows, connect


@pytest.fixture(params=["large", "awkward"])
def folder(request, data_root, awkward_dir) -> str:
    return f"{data_root}/sf0.1" if request.param == "large" else awkward_dir


def test_approx_quantiles_are_within_rank_error_bound(spark, folder):
    sql = f"""
        SELECT chemical, water_type, sample_year, list(value_std) FROM ({cleaning.MEASUREMENTS_SQL})
        GROUP BY chemical, water_type, ROLLUP (sample_year)
    """
    with connect(folder) as connection:
        values_by_key = {
            row[:3]: np.array(row[3]) for row in connection.sql(sql).fetchall()
        }
    actual = {
        row[:3]: row for row in monthly.approx_value_quantiles(spark, folder).collect()
    }
    assert actual.keys() == values_by_key.keys()
    for key, values in values_by_key.items():
        row = actual[key]
        assert (row.n, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        for percentile in BOX_PLOT_PERCENTILES:
            assert (values < row[f"p{percentile:02d}"]).sum() <= (
                percentile / 100 + 0.002
            ) * row.n + 1
            assert (values <= row[f"p{percentile:02d}"]).sum() >= (
                percentile / 100 - 0.002
            ) * row.n - 1


def test_stored_sketches_estimate_distinct_sites_per_period(spark, folder, tmp_path):
    sql = " UNION ALL ".join(
        f"SELECT chemical, water_type, '{grain}', {start_expr}::DATE, count(*), count(DISTINCT site_id)"
        f" FROM ({cleaning.DATED_RESULTS_SQL}) GROUP BY ALL"
        for grain, start_expr in (
            ("month", "month_start"),
            ("year", "make_date(sample_year, 1, 1)"),
            ("all", "NULL"),
        )
    )
    with connect(folder) as connection:
        exact_counts = {row[:4]: row[4:] for row in connection.sql(sql).fetchall()}
    actual = monthly.approx_site_counts(spark, folder, str(tmp_path)).collect()
    assert Counter(row[:4] for row in actual) == Counter(exact_counts.keys())
    for row in actual:
        n_results, n_sites = exact_counts[row[:4]]
        assert row.n_results == n_results and abs(row.approx_sites - n_sites) <= max(
            2, 0.05 * n_sites
        )
    assert_same_rows(
        estimate_distinct_sites(
            spark.read.parquet(str(tmp_path / "site_sketches.parquet"))
        ),
        actual,
    )


def test_stratified_sample_selects_ten_percent_of_sites_per_watershed(
    spark, folder, tmp_path, like_a_cluster
):
    selection_df = places.site_cluster_sample(spark, folder, str(tmp_path))
    sql = f"""
        SELECT site_id, huc8, count(*) AS n_results, count(*) OVER (PARTITION BY huc8) AS stratum_sites,
            (stratum_sites + 9) // 10 AS stratum_chosen, stratum_sites / stratum_chosen AS sample_weight
        FROM ({cleaning.RESULTS_CLEAN_SQL}) LEFT JOIN ({cleaning.SITES_MASTER_SQL}) USING (site_id)
        GROUP BY site_id, huc8
    """
    assert_matches_sql(selection_df.drop("chosen"), sql, folder)
    sites = selection_df.collect()
    sampled_sites = [site for site in sites if site.chosen]
    assert Counter(site.huc8 for site in sampled_sites) == {
        site.huc8: site.stratum_chosen for site in sites
    }
    counts_df = (
        spark.read.parquet(str(tmp_path / "sample_results.parquet"))
        .groupBy("site_id", "sample_weight")
        .count()
    )
    assert_same_rows(
        counts_df,
        [(site.site_id, site.sample_weight, site.n_results) for site in sampled_sites],
    )


def test_sampling_is_deterministic_per_seed_and_uniform_over_ids(spark):
    results_df = make_results_df(
        spark, [make_reading(f"{i:05d}", None, 1.0) for i in range(20_000)]
    )

    def get_sampled_ids(num_partitions: int, seed: int) -> set[int]:
        selection_df = sample_sites_by_watershed(
            results_df.repartition(num_partitions), make_sites_df(spark, []), seed=seed
        )
        return {int(row.site_id) for row in selection_df.filter("chosen").collect()}

    baseline_ids = get_sampled_ids(1, seed=7)
    assert get_sampled_ids(5, seed=7) == baseline_ids
    counts = [
        len(baseline_ids & get_sampled_ids(1, seed=8)),
        *Counter(n // 2000 for n in baseline_ids).values(),
        *Counter(n % 10 for n in baseline_ids).values(),
    ]
    assert all(abs(count - 200) < 4 * math.sqrt(200) for count in counts)
