"""Per-site time series analysis: smoothing, trends, exceedances, nutrient ratios and outliers.

Results are aggregated to one row per site and day or month before any window function runs. The size
of a window partition thus depends on the length of the record, not on how often a site reports.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    flatten,
    lag,
    lead,
    lit,
    max_by,
    month,
    signum,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    year,
)

from rillstat.distributed.joins import lookup_join
from rillstat.distributed.medians import aggregate_with_median
from rillstat.distributed.scratch import materialize, materialize_for_join
from rillstat.functions.arrays import sorted_median
from rillstat.functions.chemistry import CHEMICALS, NITRATE_LIMIT
from rillstat.functions.periods import month_ordinal
from rillstat.operators.cleaning import (
    filter_measurements,
    filter_positive_measurements,
    filter_with_concentration,
)
from rillstat.schemas import SERIES_KEYS


def compute_rolling_year_stats(results: DataFrame) -> DataFrame:
    """Compute the mean, trailing 12-month stats, prior-year mean and gap per site, chemical and sampled month."""
    monthly_stats = (
        filter_measurements(results)
        .groupBy(*SERIES_KEYS, "month_start")
        .agg(count("*").alias("n"), F.sum("value_std").alias("total"))
        .withColumns(
            {
                "month_no": month_ordinal("month_start"),
                "mean_value": col("total") / col("n"),
            }
        )
    )
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("month_no")
    rolling_window = series_window.rangeBetween(-11, 0)
    return monthly_stats.select(
        *SERIES_KEYS,
        "month_start",
        "mean_value",
        F.sum("n").over(rolling_window).alias("n_12"),
        (F.sum("total").over(rolling_window) / F.sum("n").over(rolling_window)).alias(
            "mean_12"
        ),
        F.max("mean_value")
        .over(series_window.rangeBetween(-12, -12))
        .alias("mean_year_before"),
        (col("month_no") - lag("month_no").over(series_window) - 1).alias("gap_months"),
    )


def _pairwise_slopes(points: Column) -> Column:
    """Return the slope per year between every pair of elements in a sorted array of ``year, value`` structs."""

    def slopes_to_later_points(first: Column, index: Column) -> Column:
        later_points = F.slice(points, index + 2, F.size(points))
        return transform(
            later_points,
            lambda second: (second.value - first.value) / (second.year - first.year),
        )

    return flatten(transform(points, slopes_to_later_points))


def _kendall_variance(points: Column) -> Column:
    """Return 18 times the variance of one season's Kendall S statistic, corrected for ties.

    A group of t tied values subtracts t(t - 1)(2t + 5), that is (t - 1)(2t + 5) for each member.
    """

    def variance_term(size: Column) -> Column:
        return (size - 1) * (2 * size + 5)

    def accumulate_variance(acc: Column, point: Column) -> Column:
        n_tied = F.size(F.filter(points, lambda other: other.value == point.value))
        return acc + variance_term(F.size(points)) - variance_term(n_tied)

    return aggregate(points, lit(0).cast("long"), accumulate_variance)


def compute_seasonal_kendall(results: DataFrame, min_months: int = 24) -> DataFrame:
    """Compute the seasonal Kendall S statistic, slope per year and z-score of each series.

    Follows Hirsch, Slack and Smith, Water Resour. Res. 18, 1982. Each month is represented by its
    lower median and compared only with the same month of other years. Ten years give at most 540
    comparisons, all evaluated within a single row per series.
    """
    keys = [*SERIES_KEYS, "month_start"]
    values = materialize(filter_measurements(results).select(*keys, "value_std"))
    monthly_medians = aggregate_with_median(
        values, keys, "value_std", name="value", lower=True
    )
    point = struct(year("month_start").alias("year"), "value")
    seasons = (
        monthly_medians.repartition(*SERIES_KEYS)
        .groupBy(*SERIES_KEYS, month("month_start"))
        .agg(sort_array(collect_list(point)).alias("points"))
    )
    series = (
        seasons.groupBy(*SERIES_KEYS)
        .agg(
            F.sum(F.size("points")).alias("n_months"),
            collect_list("points").alias("seasons"),
        )
        .filter(col("n_months") >= min_months)
    )
    slopes, score = col("slopes"), col("s_score")
    scaled_variance = aggregate(
        "seasons",
        lit(0).cast("long"),
        lambda acc, points: acc + _kendall_variance(points),
    )
    return (
        series.withColumn(
            "slopes", sort_array(flatten(transform("seasons", _pairwise_slopes)))
        )
        .withColumn(
            "s_score",
            aggregate(slopes, lit(0.0), lambda acc, slope: acc + signum(slope)).cast(
                "long"
            ),
        )
        .select(
            *SERIES_KEYS,
            "n_months",
            F.size(slopes).cast("long").alias("n_pairs"),
            "s_score",
            sorted_median(slopes).alias("slope"),
            when(score == 0, 0.0)
            .otherwise((score - signum(score)) / sqrt(scaled_variance / 18))
            .alias("z_score"),
        )
    )


def compute_molar_ratios(results: DataFrame) -> DataFrame:
    """Compute the molar ratio of nitrogen to phosphorus for each site and day with a positive value of both."""
    values = {
        name: when(col("chemical") == name, col("value_std"))
        for name in ("nitrate", "ortho")
    }
    nitrogen, phosphorus = (
        avg(value) / CHEMICALS[name].atomic_weight for name, value in values.items()
    )
    return (
        filter_positive_measurements(results)
        .groupBy("site_id", "sample_date")
        .agg(
            *(count(value).alias(f"n_{name}") for name, value in values.items()),
            *(avg(value).alias(f"{name}_mean") for name, value in values.items()),
            try_divide(nitrogen, phosphorus).alias("molar_ratio"),
            bool_or("is_nondetect").alias("any_nondetect"),
        )
        .filter("n_nitrate > 0 AND n_ortho > 0")
    )


def find_exceedance_episodes(
    results: DataFrame, chemical: str = "nitrate", threshold: float = NITRATE_LIMIT
) -> DataFrame:
    """Find each run of consecutive sampling days on which a site's maximum value exceeds ``threshold``."""
    daily_peaks = (
        filter_measurements(results.filter(col("chemical") == chemical))
        .groupBy("site_id", "sample_date")
        .agg(F.max("value_std").alias("peak"))
    )
    site_window = Window.partitionBy("site_id").orderBy("sample_date")
    exceeds = col("peak") > threshold
    # Gaps and islands: all days in an episode share the same running count of non-exceeding days.
    window_columns = {
        "clean_days": count_if(~exceeds).over(site_window),
        "next_day": lead("sample_date").over(site_window),
    }
    return (
        daily_peaks.withColumns(window_columns)
        .filter(exceeds)
        .groupBy("site_id", "clean_days")
        .agg(
            F.min("sample_date").alias("start_date"),
            F.max("sample_date").alias("end_date"),
            count("*").alias("n_days"),
            F.max("peak").alias("peak_value"),
            max_by("next_day", "sample_date").alias("cleared_date"),
        )
        .drop("clean_days")
    )


def find_outliers(
    results: DataFrame, threshold: float = 10.0, min_values: int = 12
) -> DataFrame:
    """Return the results more than ``threshold`` median absolute deviations (MAD) from their series' lower median."""
    columns = ["result_id", *SERIES_KEYS, "sample_date", "unit_raw", "value_std"]
    readings = materialize(filter_with_concentration(results).select(*columns))
    medians = aggregate_with_median(
        readings,
        SERIES_KEYS,
        "value_std",
        count("*").alias("n"),
        name="site_median",
        lower=True,
    )
    medians = materialize_for_join(medians.filter(col("n") >= min_values))
    deviation = F.abs(col("value_std") - col("site_median"))
    mad_stats = aggregate_with_median(
        lookup_join(readings, medians, SERIES_KEYS, "inner").withColumn(
            "deviation", deviation
        ),
        SERIES_KEYS,
        "deviation",
        F.first("site_median").alias("site_median"),
        name="site_mad",
        lower=True,
    )
    with_stats = lookup_join(
        readings,
        materialize_for_join(mad_stats.filter("site_mad > 0")),
        SERIES_KEYS,
        "inner",
    )
    return with_stats.filter(deviation > threshold * col("site_mad"))
