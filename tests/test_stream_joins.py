"""Check that the stream-static join with the site table does not sort micro-batches."""

from rillstat.schemas import RESULT_FEED_SCHEMA
from rillstat.streaming.feeds import read_result_streams
from rillstat.streaming.results import build_enrichment_job
from tests.builders import raw_result, make_sites_df, write_parquet
from tests.comparison import assert_same_rows


def test_uses_shuffled_hash_join_when_sites_are_too_large_to_broadcast(
    spark, tmp_path, like_a_cluster, capsys
):
    for chemical, site_id in (("nitrate", "A"), ("ortho", "unlisted")):
        (tmp_path / f"{chemical}_results").mkdir()
        write_parquet(
            tmp_path / f"{chemical}_results/0.parquet",
            [raw_result(site=site_id)],
            RESULT_FEED_SCHEMA,
        )
    sites_df = make_sites_df(spark, [{"site_id": "A", "site_name": "Mill"}])
    job = build_enrichment_job(
        read_result_streams(spark, str(tmp_path)), sites_df, str(tmp_path / "out")
    )
    query = job.start()
    query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "BuildRight" in plan and "Sort" not in plan
    assert_same_rows(
        job.read().select("site_id", "site_name"), [("A", "Mill"), ("unlisted", None)]
    )
