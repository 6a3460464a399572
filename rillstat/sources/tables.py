"""Read and write the tables in a data directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from rillstat.filesystem import claim_output
from rillstat.functions.chemistry import CHEMICALS
from rillstat.schemas import (
    EXPORT_LINE_SCHEMA,
    RESULT_FEED_SCHEMA,
    SITE_LIST_SCHEMA,
    TYPED_TABLES,
    TypedTable,
)


def _read(spark: SparkSession, data_dir: str, name: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")


def read_result_downloads(
    spark: SparkSession, data_dir: str, *chemicals: str
) -> dict[str, DataFrame]:
    """Read the raw results for the given chemicals (all chemicals by default)."""
    return {
        name: _read(spark, data_dir, f"{name}_results", RESULT_FEED_SCHEMA)
        for name in chemicals or CHEMICALS
    }


def read_site_lists(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the raw site lists in order of precedence."""
    return [
        _read(spark, data_dir, f"{name}_sites", SITE_LIST_SCHEMA) for name in CHEMICALS
    ]


def read_staged_table(
    spark: SparkSession, data_dir: str, table: TypedTable
) -> DataFrame:
    """Read the all-string staging version of a typed table, as delivered by the source."""
    return _read(spark, data_dir, f"stg_{table.name}", table.staged_schema)


def read_staged_tables(
    spark: SparkSession, data_dir: str
) -> dict[TypedTable, DataFrame]:
    """Read all four staging tables."""
    return {table: read_staged_table(spark, data_dir, table) for table in TYPED_TABLES}


def to_staging_format(df: DataFrame) -> DataFrame:
    """Cast every column to string so that typed rows go through the same load rules as staged files."""
    return df.selectExpr(*(f"string({name}) AS {name}" for name in df.columns))


def read_typed_tables_as_staged(
    spark: SparkSession, data_dir: str
) -> dict[TypedTable, DataFrame]:
    """Read the four typed tables and convert them with ``to_staging_format``."""
    return {
        table: to_staging_format(spark.read.parquet(f"{data_dir}/{table.name}.parquet"))
        for table in TYPED_TABLES
    }


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the headerless exports as one row per line, with its file name, layout and delimiter."""
    return _read(spark, data_dir, "export_lines", EXPORT_LINE_SCHEMA)


def write_table(df: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Overwrite the named table with ``df`` and return a DataFrame that reads it back."""
    path = f"{data_dir}/{name}.parquet"
    claim_output(df.sparkSession, path)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
