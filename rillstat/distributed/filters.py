"""Filtering on columns that are expensive to compute."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, lit, when


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter like ``df.where(condition)``, but prevent predicate pushdown.

    Spark pushes a plain filter below a projection by inlining each column's expression, so text
    would be reparsed for every reference, and no file format can use such a predicate anyway.
    A generator that emits zero or one row is not pushed down and still allows column pruning.
    """
    return df.withColumn("_keep", explode(when(condition, array(lit(True))))).drop(
        "_keep"
    )
