"""A year-ahead forecast of each site's monthly concentration."""

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    cos,
    count,
    covar_pop,
    exp,
    greatest,
    least,
    lit,
    month,
    sin,
    var_pop,
    when,
    zeroifnull,
)

from rillstat.distributed.scratch import materialize
from rillstat.functions.chemistry import CHEMICALS
from rillstat.operators.cleaning import filter_positive_measurements
from rillstat.schemas import SERIES_KEYS

# Task completion order affects the last digits of a fit, so weights are rounded for reproducibility.
_ROUND_DIGITS = 6


def forecast_months(results: DataFrame, year: int, min_history: int = 12) -> DataFrame:
    """Return the ``actual`` geometric mean, series ``baseline`` and ``forecast`` for each sampled month of ``year``.

    A month's deviation from the baseline is predicted from the series' earlier years, using the
    site's seasonality, its trend, the previous year's mean and the chemical's shared seasonality.
    The predictor weights come from one regression over all series, trained on the years before ``year``.
    """
    monthly_means = (
        filter_positive_measurements(results)
        .groupBy(*SERIES_KEYS, "sample_year", "month_start")
        .agg(avg("log_value").alias("level"))
    )
    predictors, history_stats = _build_predictors()
    features_df = materialize(
        monthly_means.withColumns({**history_stats, **predictors})
        .filter(col("n_history") >= min_history)
        .withColumn("label", col("level") - col("usual"))
    )
    deviation = _fit_baseline_deviation(
        features_df.filter(col("sample_year") < year), list(predictors)
    )
    return features_df.filter(col("sample_year") == year).select(
        *SERIES_KEYS,
        "month_start",
        exp("level").alias("actual"),
        exp("usual").alias("baseline"),
        exp(col("usual") + deviation).alias("forecast"),
    )


def _build_predictors() -> tuple[dict[str, Column], dict[str, Column]]:
    """Return the predictors of a month's mean log value, and the count and mean of the history they use."""
    by_year = Window.partitionBy(*SERIES_KEYS).orderBy("sample_year")
    prior_years = by_year.rangeBetween(Window.unboundedPreceding, -1)
    last_year = by_year.rangeBetween(-1, -1)
    n = count("*").over(prior_years)
    baseline = avg("level").over(prior_years)

    def demean(x: Column) -> Column:
        return x - avg(x).over(prior_years)

    def estimate_effect(x: Column, penalty: float) -> Column:
        """Apply the series' ridge slope on ``x`` to this month. Shorter histories shrink the slope more towards zero."""
        return (
            demean(x)
            * covar_pop("level", x).over(prior_years)
            / (var_pop(x).over(prior_years) + penalty / (n + 1))
        )

    angle = month("month_start") * (math.pi / 6)
    harmonics = {"sin": sin(angle), "cos": cos(angle)}
    n_last_year = count("*").over(last_year)
    predictors = {
        "own_wave": estimate_effect(harmonics["sin"], 2.0)
        + estimate_effect(harmonics["cos"], 2.0),
        "own_trend": estimate_effect(col("sample_year"), 100.0),
        "last_year": zeroifnull(
            (avg("level").over(last_year) - baseline) * n_last_year / (n_last_year + 3)
        ),
        **{
            f"{chemical}_{name}": when(
                col("chemical") == chemical, demean(harmonic)
            ).otherwise(0.0)
            for chemical in CHEMICALS
            for name, harmonic in harmonics.items()
        },
    }
    return predictors, {"n_history": n, "usual": baseline}


def _fit_baseline_deviation(train_df: DataFrame, predictors: list[str]) -> Column:
    """Return the fitted deviation from the baseline, clipped to the largest absolute label, or zero if there is none."""
    max_deviation = train_df.agg(F.max(F.abs("label"))).first()[0]
    if not max_deviation:
        return lit(0.0)
    examples = VectorAssembler(inputCols=predictors, outputCol="features").transform(
        train_df
    )
    model = LinearRegression(solver="normal", regParam=0.001).fit(examples)
    weights = model.coefficients.toArray().round(_ROUND_DIGITS).tolist()
    fitted = sum(
        (col(name) * weight for name, weight in zip(predictors, weights)),
        round(model.intercept, _ROUND_DIGITS),
    )
    return least(greatest(fitted, lit(-max_deviation)), lit(max_deviation))
