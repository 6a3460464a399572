"""Distributed top-k search over all rows, in tiles of bounded size.

Rows are hash-partitioned by ID into shards, and queries into blocks, so identical vectors do not
cause skew. Each task searches one shard for one block and returns the shard's top rows per query.
Neither side is broadcast or collected, so both can scale with the data.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
    zeroifnull,
)

from rillstat.distributed.scratch import materialize

# Ensures that even small tables are searched in parallel.
MIN_SHARDS = 4
# Fixed size added per row, so that partitions with very short vectors also stay bounded.
_ROW_OVERHEAD = 8


def all_finite(values: Column) -> Column:
    """Check that an array is non-null and contains only finite numbers."""
    return forall(
        values,
        lambda value: coalesce(F.abs(value.cast("double")) < float("inf"), lit(False)),
    )


def deduplicate_vectors(df: DataFrame) -> DataFrame:
    """Materialize ``vec_id, vector``, dropping null IDs and keeping the minimum vector for each ID."""
    return materialize(
        df.filter("vec_id IS NOT NULL")
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )


def assign_partitions(
    df: DataFrame,
    partition_col: str,
    row_size: Column,
    target_size: int,
    min_partitions: int = 1,
) -> tuple[DataFrame, int]:
    """Hash rows into partitions of about ``target_size`` values. Return the DataFrame and the partition count."""
    total_size = df.agg(zeroifnull(F.sum(row_size + _ROW_OVERHEAD))).first()[0]
    n_partitions = max(min_partitions, -(-total_size // target_size))
    return (
        df.withColumn(
            partition_col, pmod(xxhash64("vec_id"), lit(n_partitions)).cast("int")
        ),
        n_partitions,
    )


def search_tiles(
    shards: tuple[DataFrame, int],
    blocks: tuple[DataFrame, int],
    search: Callable[[pa.Table, pa.Table], pa.Table],
    score_type: str,
    k: int,
    exclude_self: bool,
) -> DataFrame:
    """Run ``search(shard, block)`` per tile and merge its ``query_id, vec_id, score`` rows into each query's top ``k``.

    Spark also pushes the rank limit below the shuffle, so each task shuffles at most ``k`` rows per query.
    """
    (vectors, n_shards), (queries, n_blocks) = shards, blocks
    result_schema = pa.schema(
        {
            "query_id": pa.int64(),
            "vec_id": pa.int64(),
            "score": pa.type_for_alias(score_type),
        }
    )

    def replicate_to_tiles(df: DataFrame, partition_col: str, n_partitions: int):
        return df.withColumn(
            partition_col, explode(sequence(lit(0), lit(n_partitions - 1)))
        ).groupBy("shard", "block")

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        return (
            search(shard, block)
            if len(shard) and len(block)
            else result_schema.empty_table()
        )

    tiles = replicate_to_tiles(vectors, "block", n_blocks).cogroup(
        replicate_to_tiles(queries, "shard", n_shards)
    )
    candidates = tiles.applyInArrow(
        search_tile,
        f"query_id long, vec_id long, score {score_type.replace('int64', 'long')}",
    )
    candidates = candidates.filter("query_id != vec_id") if exclude_self else candidates
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )
