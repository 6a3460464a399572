"""Fixed-size approximate aggregations for inputs where exact ones are too expensive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)

from rillstat.operators.cleaning import filter_dated, filter_measurements
from rillstat.schemas import MONTH_KEYS, WATER_KEYS

BOX_PLOT_PERCENTILES = (5, 25, 50, 75, 95)


def estimate_value_quantiles(
    results: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate box-plot statistics per year and overall (null ``sample_year``). Count, min and max are exact."""
    fractions = [percent / 100 for percent in BOX_PLOT_PERCENTILES]
    year_keys = [*WATER_KEYS, "sample_year"]
    stats = (
        filter_measurements(results)
        .groupingSets([year_keys, WATER_KEYS], *year_keys)
        .agg(
            count("*").alias("n"),
            F.min("value_std").alias("min_value"),
            percentile_approx("value_std", fractions, int(1 / rank_error)).alias(
                "quantiles"
            ),
            F.max("value_std").alias("max_value"),
        )
    )
    quantiles = [
        col("quantiles")[i].alias(f"p{percent:02d}")
        for i, percent in enumerate(BOX_PLOT_PERCENTILES)
    ]
    return stats.select(*year_keys, "n", "min_value", *quantiles, "max_value")


def sketch_monthly_sites(results: DataFrame, precision: int = 14) -> DataFrame:
    """Return each month's row count and a HyperLogLog ``sketch`` of its sites (at most 8 kB, 0.8% standard error)."""
    return (
        filter_dated(results)
        .groupBy(*MONTH_KEYS)
        .agg(
            count("*").alias("n_results"),
            hll_sketch_agg("site_id", precision).alias("sketch"),
        )
    )


def estimate_distinct_sites(sketches: DataFrame) -> DataFrame:
    """Estimate distinct site counts per month, per year and overall by merging the monthly sketches."""
    periods_expr = "stack(3, 'month', month_start, 'year', trunc(month_start, 'year'), 'all', NULL)"
    return (
        sketches.selectExpr("*", f"{periods_expr} AS (period_kind, period_start)")
        .groupBy(*WATER_KEYS, "period_kind", "period_start")
        .agg(
            F.sum("n_results").alias("n_results"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_sites"),
        )
    )
