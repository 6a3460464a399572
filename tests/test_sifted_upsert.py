"""Check that an upsert ranks only incoming rows whose key is duplicated in the batch or already stored."""

from rillstat.operators.arrivals import latest_rows
from rillstat.plans import deliveries
from tests.builders import make_downloads, raw_result
from tests.comparison import assert_same_rows


def test_unique_new_ids_are_inserted_without_ranking(
    spark, tmp_path, monkeypatch, like_a_cluster
):
    ranked_row_counts = []
    table = deliveries.LatestResults(spark, str(tmp_path))

    def count_and_rank(df, key):
        ranked_row_counts.append(df.count())
        return latest_rows(df, key)

    monkeypatch.setattr(deliveries, "latest_rows", count_and_rank)
    table.merge(make_downloads(spark, [raw_result(f"r{i}") for i in (0, *range(50))]))
    table.merge(
        make_downloads(spark, [raw_result(f"r{i}", value="2") for i in range(49, 99)])
    )
    assert ranked_row_counts == [2, 1]
    expected = [(f"r{i}", 1.0 if i < 49 else 2.0) for i in range(99)]
    assert_same_rows(table.read().select("result_id", "value_std"), expected)
