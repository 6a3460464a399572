"""Cast staged text to typed columns and validate the key and width constraints that Parquet does not enforce."""

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    when,
)

from rillstat.distributed.joins import lookup_join, union_by_name
from rillstat.distributed.scratch import materialize_for_join
from rillstat.functions import parsing
from rillstat.schemas import TypedColumn, TypedTable

_PARSERS = {
    "string": parsing.blank_to_null,
    "double": parsing.parse_number,
    "int": parsing.parse_integer,
    "date": parsing.parse_date,
    "boolean": parsing.parse_flag,
}


def parse_column(column: TypedColumn) -> Column:
    """Parse the staged text column of the same name into its declared type."""
    text = col(column.name)
    if column.keep_blank:
        return text
    parser = (
        parsing.parse_scrubbed_number if column.scrub_na else _PARSERS[column.data_type]
    )
    return parser(text).alias(column.name)


def cast_to_schema(staged: DataFrame, table: TypedTable) -> DataFrame:
    """Cast all staged rows to the table's schema. Unparseable and blank values become null."""
    return staged.select(*(parse_column(column) for column in table.columns))


def has_required_values(table: TypedTable) -> Column:
    """Return whether all required columns of a typed row are non-null."""
    return reduce(
        and_, (isnotnull(column.name) for column in table.columns if column.required)
    )


def load_rows(staged: DataFrame, table: TypedTable) -> DataFrame:
    """Cast staged rows and drop those missing a required value. Duplicate keys and overlong text are kept."""
    return cast_to_schema(staged, table).filter(has_required_values(table))


def _width_violations(table: TypedTable) -> dict[str, Column]:
    return {
        column.name: length(column.name) > column.width
        for column in table.columns
        if column.width
    }


def _overlong_column_names(table: TypedTable) -> Column:
    """Return the comma-separated names of a row's overlong columns, or an empty string if there are none."""
    return concat_ws(
        ",",
        *(when(violated, name) for name, violated in _width_violations(table).items())
    )


def find_duplicate_keys(loaded: DataFrame, table: TypedTable) -> DataFrame:
    """Return each duplicate key with its row count ``n``."""
    return loaded.groupBy(*table.key).agg(count("*").alias("n")).filter(col("n") > 1)


def find_violating_keys(loaded: DataFrame, table: TypedTable) -> DataFrame:
    """Return the keys of rows that cannot be published, with the violated rule and the affected columns."""
    duplicates = find_duplicate_keys(loaded, table).select(
        *table.key,
        lit("repeated_key").alias("rule_name"),
        lit(",".join(table.key)).alias("column_name"),
        "n"
    )
    overlong = (
        loaded.withColumns(
            {"rule_name": lit("too_wide"), "column_name": _overlong_column_names(table)}
        )
        .filter(col("column_name") != "")
        .groupBy(*table.key, "rule_name", "column_name")
        .agg(count("*").alias("n"))
    )
    return duplicates.unionByName(overlong)


def with_load_status(typed: DataFrame, table: TypedTable) -> DataFrame:
    """Add the first matching load status as ``fate``: ``dropped``, ``repeated_key``, ``too_wide`` or ``published``.

    All rows with a duplicate key are flagged, since there is no way to tell which one is correct.
    """
    is_complete = has_required_values(table)
    duplicates = materialize_for_join(
        find_duplicate_keys(typed.filter(is_complete), table)
    ).withColumnRenamed("n", "_copies")
    status = (
        when(~is_complete, "dropped")
        .when(isnotnull("_copies"), "repeated_key")
        .when(_overlong_column_names(table) != "", "too_wide")
        .otherwise("published")
    )
    return lookup_join(typed, duplicates, table.key).select(
        *table.names, status.alias("fate")
    )


def _count_table_violations(staged: DataFrame, table: TypedTable) -> DataFrame:
    typed = cast_to_schema(staged, table)
    is_complete = has_required_values(table)
    rules = [
        ("required", column.name, isnull(column.name))
        for column in table.columns
        if column.required
    ]
    rules += [
        ("too_wide", name, violated & is_complete)
        for name, violated in _width_violations(table).items()
    ]
    row_violations = typed.agg(
        array(
            *(
                struct(lit(rule), lit(name), count_if(violated))
                for rule, name, violated in rules
            )
        ).alias("all")
    ).select(inline("all").alias("rule_name", "column_name", "n"))
    key_violations = find_duplicate_keys(typed.filter(is_complete), table).select(
        lit("repeated_key").alias("rule_name"),
        lit(",".join(table.key)).alias("column_name"),
        F.sum("n").alias("n"),
    )
    return row_violations.unionByName(key_violations).select(
        lit(table.name).alias("tbl"), "*"
    )


def count_violations(staged: Mapping[TypedTable, DataFrame]) -> DataFrame:
    """Count rows violating each ``required``, ``repeated_key`` and ``too_wide`` rule. A row may violate several."""
    return union_by_name(
        _count_table_violations(df, table) for table, df in staged.items()
    ).filter(col("n") > 0)
