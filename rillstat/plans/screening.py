"""The screening job: validate a directory of raw downloads, ingest the valid files and report the rejected ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, isnull, length, lit, when

from rillstat.distributed.joins import lookup_join, union_by_name
from rillstat.functions.chemistry import CHEMICALS
from rillstat.operators.cleaning import land_results
from rillstat.schemas import RAW_RESULT_COLUMNS
from rillstat.session import map_concurrently
from rillstat.sources.delimited import Download, locate
from rillstat.sources.tables import write_table

_FILE_KEYS = ["chemical", "file_name"]


def validate_and_ingest_downloads(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Validate every CSV file in ``<input_dir>/<chemical>_results`` and ingest or reject each one as a whole.

    A file is ``refused`` if it is empty, lacks a required column, has an unclosed quote or contains a
    record with more fields than the header, which indicates shifted columns. Writes three Parquet tables:
    ``landed_results``, ``overlong_records`` and ``screening``. Returns ``screening``, which has one row per
    file with its record counts, ``outcome``, ``problem`` and the number of rows and characters ingested.
    """

    def validate_download(chemical: str) -> tuple[DataFrame, DataFrame, DataFrame]:
        download = Download(
            spark,
            locate(spark, input_dir, f"{chemical}_results", "csv"),
            RAW_RESULT_COLUMNS,
        )
        key_columns = lit(chemical).alias("chemical"), download.files.relative_name(
            "file"
        ).alias("file_name")
        return (
            download.survey.select(
                *key_columns,
                "n_records",
                "max_fields",
                download.problem().alias("problem"),
            ),
            download.overlong_records().select(*key_columns, "*").drop("file"),
            download.rows()
            .withColumn("file_name", download.files.relative_name("line_id.file"))
            .drop("line_id"),
        )

    file_stats, overlong, raw_results = zip(
        *map_concurrently(spark, validate_download, CHEMICALS)
    )
    overlong = write_table(union_by_name(overlong), output_dir, "overlong_records")
    landed = write_table(
        land_results(dict(zip(CHEMICALS, raw_results))), output_dir, "landed_results"
    )

    char_count = length(concat_ws("", *(column.name for column in RAW_RESULT_COLUMNS)))
    landed_stats = landed.groupBy(*_FILE_KEYS).agg(
        count("*").alias("n_landed"), F.sum(char_count).alias("n_chars")
    )
    report = lookup_join(
        union_by_name(file_stats),
        overlong.groupBy(*_FILE_KEYS).agg(count("*").alias("n_overlong")),
        _FILE_KEYS,
    )
    outcome = when(isnull("problem"), "landed").otherwise("refused").alias("outcome")
    columns = [
        *_FILE_KEYS,
        "n_records",
        "n_overlong",
        "max_fields",
        outcome,
        "n_landed",
        "n_chars",
        "problem",
    ]
    return write_table(
        lookup_join(report, landed_stats, _FILE_KEYS).fillna(0).select(*columns),
        output_dir,
        "screening",
    )
