"""Helpers for applying NumPy functions per group and finding the groups small enough to fit in memory."""

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from rillstat.distributed.joins import lookup_join
from rillstat.distributed.scratch import broadcast_if_small, materialize
from rillstat.session import register_pickle_by_value

register_pickle_by_value(__name__)

Columns = Mapping[str, Sequence]


def split_by_group_size(
    df: DataFrame, keys: Sequence[str], max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into groups with at most ``max_rows`` rows and larger groups (None if there are none)."""
    group_sizes = df.groupBy(*keys).agg(count("*").alias("_size"))
    oversized_keys = materialize(
        group_sizes.filter(col("_size") > max_rows).drop("_size")
    )
    if oversized_keys.isEmpty():
        return df, None
    oversized_keys = broadcast_if_small(oversized_keys)
    return lookup_join(df, oversized_keys, keys, "left_anti"), lookup_join(
        df, oversized_keys, keys, "left_semi"
    )


def prepend_key_schema(df: DataFrame, keys: Sequence[str], schema: str) -> str:
    """Prepend the key columns of ``df`` to the DDL string ``schema``."""
    types = dict(df.dtypes)
    return ", ".join([*(f"`{key}` {types[key]}" for key in keys), schema])


def prepend_key_columns(
    group: pa.Table, keys: Sequence[str], columns: Columns
) -> pa.Table:
    """Build a table from ``columns`` with the group's key prepended to every row."""
    first_row = np.zeros(len(next(iter(columns.values()))), dtype=np.int64)
    return pa.table({**{key: group[key].take(first_row) for key in keys}, **columns})


def apply_per_group(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], Columns],
    result_schema: str,
) -> DataFrame:
    """Apply ``func``, whose output matches ``result_schema``, to each group. Group sizes must be bounded."""
    schema = prepend_key_schema(df, keys, result_schema)
    return df.groupBy(*keys).applyInArrow(
        lambda group: prepend_key_columns(group, keys, func(group)), schema
    )
