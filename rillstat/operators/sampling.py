"""Reproducible site-level sampling, stratified by watershed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, count, lit, xxhash64

from rillstat.distributed.joins import lookup_join
from rillstat.distributed.ordering import GroupOrder
from rillstat.distributed.scratch import materialize_for_join


def sample_sites_by_watershed(
    results: DataFrame, sites: DataFrame, one_in_n: int = 10, seed: int = 7
) -> DataFrame:
    """Return every site that has results, flagging one in ``one_in_n`` per watershed (at least one) as ``chosen``.

    Sites are ranked by a seeded hash of their id, so all sites in a stratum are equally likely to be
    selected. Those without a watershed form their own stratum. ``sample_weight`` is the inverse of a
    site's inclusion probability.
    """
    per_site = results.groupBy("site_id").agg(count("*").alias("n_results"))
    sampling_frame = per_site.join(sites.select("site_id", "huc8"), "site_id", "left")
    hash_order = GroupOrder(["huc8"], xxhash64(lit(seed), "site_id"), "site_id")
    sample_size = ceil(col("stratum_sites") / one_in_n)
    return hash_order.number(
        sampling_frame, index="position", size="stratum_sites"
    ).select(
        "site_id",
        "huc8",
        "n_results",
        "stratum_sites",
        sample_size.alias("stratum_chosen"),
        (col("stratum_sites") / sample_size).alias("sample_weight"),
        (col("position") < sample_size).alias("chosen"),
    )


def filter_to_sampled_sites(results: DataFrame, site_selection: DataFrame) -> DataFrame:
    """Return all results of the sampled sites, with their ``sample_weight``."""
    weights = materialize_for_join(
        site_selection.filter("chosen").select("site_id", "sample_weight")
    )
    return lookup_join(results, weights, ["site_id"], "inner")
