"""Operators for late-arriving and duplicate results. The input is cleaned results with ``received_at``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    datediff,
    desc,
    expr,
    row_number,
)

from rillstat.distributed.joins import lookup_join
from rillstat.distributed.scratch import materialize_for_join
from rillstat.operators.cleaning import filter_dated
from rillstat.operators.staging import find_duplicate_keys
from rillstat.schemas import RESULTS

DELAY_THRESHOLDS_DAYS = (30, 90, 365)
ARRIVED_SCHEMA = f"{RESULTS.schema}, received_at timestamp_ntz"
# Versions of a result are ordered by arrival time, then by their values (nulls first), so only identical rows tie.
VERSION_ORDER = ("received_at", *RESULTS.names[1:])


def latest_rows(results: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest row of each group according to ``VERSION_ORDER``.

    Spark keeps only each task's latest row per group before the shuffle, so heavily duplicated ids cause no skew.
    """
    latest_first = Window.partitionBy(*keys).orderBy(*map(desc, VERSION_ORDER))
    return (
        results.withColumn("_age", row_number().over(latest_first))
        .filter("_age = 1")
        .drop("_age")
    )


def summarize_arrival_delays(results: DataFrame) -> DataFrame:
    """Return the fraction of results received within each of ``DELAY_THRESHOLDS_DAYS``, per chemical and sampling month."""
    delay = datediff(col("received_at").cast("date"), "sample_date")
    fractions = [
        avg((delay <= days).cast("double")).alias(f"within_{days}_days")
        for days in DELAY_THRESHOLDS_DAYS
    ]
    by_month = filter_dated(results).groupBy("chemical", "month_start")
    return by_month.agg(
        count("*").alias("n"), *fractions, F.max(delay).alias("max_delay_days")
    )


def find_corrected_results(results: DataFrame) -> DataFrame:
    """Return the result ids whose versions differ, with the changed columns. Rows resent unchanged are not corrections."""
    # A column changed if its min and max differ. Wrapping it in a struct keeps min and max from skipping nulls.
    changed_cols = [
        expr(f"if(min(struct({name})) <> max(struct({name})), '{name}', NULL)")
        for name in RESULTS.names[1:]
    ]
    # Few ids are duplicated, so filtering to those first keeps all other rows out of the wide aggregation.
    duplicates = lookup_join(
        results,
        materialize_for_join(find_duplicate_keys(results, RESULTS)),
        ["result_id"],
        "left_semi",
    )
    return (
        duplicates.groupBy("result_id")
        .agg(
            count("*").alias("n_rows"),
            F.min("received_at").cast("date").alias("first_received"),
            F.max("received_at").cast("date").alias("last_received"),
            concat_ws(",", *changed_cols).alias("changed_columns"),
        )
        .filter("changed_columns <> ''")
    )
