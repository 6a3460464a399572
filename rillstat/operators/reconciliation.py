"""Reconcile a data provider's monthly summary against the results delivered with it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    expr,
    first,
    isnotnull,
    isnull,
    size,
    when,
)

from rillstat.operators.monthly import estimate_months
from rillstat.schemas import AGG_MONTH, MONTH_KEYS, WATER_KEYS

_COUNT_COLUMNS = ("n", "n_sites")
_COMPARED_COLUMNS = (*_COUNT_COLUMNS, "nd_frac", "value")
# Providers report their values with limited precision.
_ABSOLUTE_TOLERANCE = 1e-9
_RELATIVE_TOLERANCE = 1e-6


def _is_mismatch(name: str) -> Column:
    stated = col(f"stated_{name}")
    computed = col(name)
    tolerance = (
        0
        if name in _COUNT_COLUMNS
        else _ABSOLUTE_TOLERANCE + _RELATIVE_TOLERANCE * F.abs(computed)
    )
    return isnull(stated) | (F.abs(stated - computed) > tolerance)


def reconcile_summary(results: DataFrame, summary: DataFrame) -> DataFrame:
    """Return the stated value, computed value and ``status`` for each month and metric in either input.

    The status is ``repeated`` if the key is duplicated in the summary, ``unstated`` if it is missing
    from it, and ``unsupported`` if no result has a value for it. Otherwise it is ``agrees``, or
    ``differs`` with the mismatched columns listed in ``differing``.
    """
    keys = list(AGG_MONTH.key)
    n_stated = col("n_stated")
    computed = estimate_months(results.dropna(subset=list(WATER_KEYS))).selectExpr(
        *MONTH_KEYS,
        *_COMPARED_COLUMNS[:-1],
        "stack(2, 'mean', mean_value, 'median', median_value) AS (metric, value)",
    )
    summary_values = summary.withColumn(
        "value", expr("if(metric = 'median', median_value, mean_value)")
    )
    stated_columns = [
        when(count("*") == 1, first(name)).alias(f"stated_{name}")
        for name in _COMPARED_COLUMNS
    ]
    stated = summary_values.groupBy(*keys).agg(
        count("*").alias("n_stated"), *stated_columns
    )

    is_comparable = (n_stated == 1) & isnotnull("n")
    mismatches = array_compact(
        array(
            *(
                when(is_comparable & _is_mismatch(name), name)
                for name in _COMPARED_COLUMNS
            )
        )
    )
    status = (
        when(n_stated > 1, "repeated")
        .when(n_stated == 0, "unstated")
        .when(isnull("n"), "unsupported")
        .when(size(mismatches) > 0, "differs")
        .otherwise("agrees")
    )
    output_columns = (
        col("value").alias("computed_value"),
        status.alias("status"),
        mismatches.alias("differing"),
    )
    return (
        stated.join(computed, keys, "full")
        .fillna(0, ["n_stated"])
        .select(*keys, n_stated, "stated_value", *output_columns)
    )
