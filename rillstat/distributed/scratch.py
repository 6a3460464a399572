"""Intermediate tables materialized in the shared checkpoint directory, where they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from rillstat.filesystem import create_temporary_folder

# Maximum in-memory size of a broadcast table.
BROADCAST_BYTES = 64 * 2**20
# Maximum per-partition size of the build side of a shuffle hash join.
HASHED_BYTES = 256 * 2**20
_BYTES_PER_VALUE = 16


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may do without one."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that every executor can reach"
    )


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty shared directory that is deleted when the application exits."""
    scratch_dir = f"{get_checkpoint_root(spark)}/rillstat-{uuid4().hex}"
    create_temporary_folder(spark, scratch_dir)
    return scratch_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch directory and return a DataFrame that reads it back.

    Besides truncating the lineage, a Parquet copy allows downstream column pruning and gives the
    optimizer an actual size for choosing join strategies.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_dir(spark)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if it is small enough, or a sort-merge join hint otherwise.

    Size is estimated from the values, since repetitive text can be far larger in memory than on disk.
    """
    return (
        broadcast(df)
        if _estimate_size_bytes(df) <= BROADCAST_BYTES
        else df.hint("merge")
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    string_casts = ", ".join(f"string(`{name}`)" for name in df.columns)
    row_bytes = f"octet_length(concat_ws('', {string_casts})) + {_BYTES_PER_VALUE * len(df.columns)}"
    return df.selectExpr(f"zeroifnull(sum({row_bytes}))").first()[0]


def materialize_for_join(df: DataFrame) -> DataFrame:
    """Materialize the smaller side of a join and broadcast it if it is small enough.

    Spark estimates an aggregate to be about as large as its input, so it would otherwise shuffle
    the other side before runtime statistics were available.
    """
    return broadcast_if_small(materialize(df))


def materialize_for_stream(df: DataFrame) -> DataFrame:
    """Materialize the static side (one row per key) of a stream-static join and choose a join hint by size.

    A sort-merge join sorts each micro-batch partition, which grows with the backlog and with key skew.
    A table too large to broadcast therefore uses a shuffle hash join if its partitions fit, avoiding the sort.
    """
    static_df = materialize(df)
    size = _estimate_size_bytes(static_df)
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if size <= BROADCAST_BYTES:
        return broadcast(static_df)
    return static_df.hint(
        "shuffle_hash" if size <= num_partitions * HASHED_BYTES else "merge"
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the context. Intended for streams, where scratch tables would accumulate indefinitely.

    Lineage is preserved, so partitions on a lost executor are recomputed.
    """
    try:
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()
