"""Linear trend and annual seasonality of each watershed's log concentration."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, expr, var_pop

from rillstat.distributed.groups import Columns, apply_per_group
from rillstat.operators.cleaning import filter_positive_measurements
from rillstat.operators.sites import join_watersheds
from rillstat.schemas import WATERSHED_KEYS
from rillstat.session import register_pickle_by_value

register_pickle_by_value(__name__)


def fit_trend_and_seasonality(
    results: DataFrame,
    sites: DataFrame,
    base_year: int = 2020,
    min_months: int = 24,
    min_calendar_months: int = 6,
) -> DataFrame:
    """Fit log value = intercept + slope * t + an annual harmonic per watershed, with t in years since ``base_year``.

    Rows in the same month share their predictors, so the monthly count, mean and variance are sufficient statistics.
    """
    monthly_stats = (
        join_watersheds(filter_positive_measurements(results), sites)
        .groupBy(
            *WATERSHED_KEYS,
            expr(f"(sample_year - {base_year}) * 12 + month(sample_date) - 1").alias(
                "month"
            ),
        )
        .agg(
            count("*").alias("n"),
            avg("log_value").alias("mean"),
            var_pop("log_value").alias("variance"),
        )
    )
    coef_schema = "intercept double, slope double, sin_coef double, cos_coef double"
    fits = apply_per_group(
        monthly_stats,
        WATERSHED_KEYS,
        _fit_harmonic_regression,
        f"n bigint, {coef_schema}, rmse double, months bigint, calendar_months bigint",
    )
    has_enough_months = (col("months") >= min_months) & (
        col("calendar_months") >= min_calendar_months
    )
    return fits.filter(has_enough_months).drop("months", "calendar_months")


def _fit_harmonic_regression(months: pa.Table) -> Columns:
    month, n, mean, variance = (
        months[name].to_numpy() for name in ("month", "n", "mean", "variance")
    )
    angle = 2 * np.pi * (month % 12) / 12
    design = np.column_stack(
        [np.ones(len(month)), month / 12, np.sin(angle), np.cos(angle)]
    )
    coefficients = np.linalg.lstsq(
        design * np.sqrt(n)[:, None], mean * np.sqrt(n), rcond=None
    )[0]
    mse = np.average(variance + (mean - design @ coefficients) ** 2, weights=n)
    return {
        "n": [n.sum()],
        **dict(
            zip(("intercept", "slope", "sin_coef", "cos_coef"), coefficients[:, None])
        ),
        "rmse": [np.sqrt(mse)],
        "months": [len(month)],
        "calendar_months": [len(np.unique(month % 12))],
    }
