"""Small jobs that each write an extract of the results and return a report on it."""

from pyspark.sql import DataFrame

from rillstat.operators.audits import (
    count_cleaning_outcomes,
    get_dropped_rows,
    with_cleaning_outcome,
)
from rillstat.operators.sampling import (
    sample_sites_by_watershed,
    filter_to_sampled_sites,
)
from rillstat.operators.sketches import estimate_distinct_sites, sketch_monthly_sites
from rillstat.sources.tables import write_table


def quarantine_dropped_results(landed: DataFrame, output_dir: str) -> DataFrame:
    """Write the raw rows dropped by cleaning to ``dropped_results`` and return row counts per cleaning outcome."""
    outcomes = with_cleaning_outcome(landed)
    write_table(get_dropped_rows(outcomes), output_dir, "dropped_results")
    return count_cleaning_outcomes(outcomes)


def write_site_sketches(results: DataFrame, output_dir: str) -> DataFrame:
    """Write the monthly ``site_sketches`` and return the estimated distinct site count for every period."""
    return estimate_distinct_sites(
        write_table(sketch_monthly_sites(results), output_dir, "site_sketches")
    )


def write_site_sample(
    results: DataFrame,
    sites: DataFrame,
    output_dir: str,
    one_in: int = 10,
    seed: int = 7,
) -> DataFrame:
    """Write and return ``sample_sites``, and write the sampled sites' results to ``sample_results``."""
    site_sample = write_table(
        sample_sites_by_watershed(results, sites, one_in, seed),
        output_dir,
        "sample_sites",
    )
    write_table(
        filter_to_sampled_sites(results, site_sample), output_dir, "sample_results"
    )
    return site_sample
