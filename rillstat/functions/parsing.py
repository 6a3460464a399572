"""Strict parsers for string columns. Malformed values become null.

Spark's built-in casts are too lenient for laboratory data (they accept ``1d`` and ``inf`` as
numbers and ``2020`` as a date), so values are validated with a regex before casting.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    expr,
    greatest,
    length,
    lit,
    lower,
    lpad,
    ltrim,
    nanvl,
    replace,
    rtrim,
    substring,
    trim,
    when,
)

# Exact strings that represent a missing value in a raw download.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Lowercase strings treated as true in a staged non-detect flag.
TRUE_TOKENS = ("1", "true", "t", "yes", "y", "nd", "nondetect", "non-detect")

_NUMBER_PATTERN = r"^ *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_INTEGER_PATTERN = r"^ *+[+-]?[0-9]++ *+\z"
_DATE_PATTERN = r"^ *+(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T]|\z)"


def missing_to_null(col_name: str) -> Column:
    """Replace missing-value tokens in the named column with null."""
    tokens = ", ".join(f"'{token}'" for token in NULL_TOKENS)
    return expr(f"CASE WHEN `{col_name}` NOT IN ({tokens}) THEN `{col_name}` END")


def blank_to_null(text: Column) -> Column:
    """Replace empty or space-only strings with null. Other values are not trimmed."""
    return when(rtrim(text) != "", text)


def parse_number(text: Column) -> Column:
    """Parse a finite double from decimal or scientific notation."""
    number = when(text.rlike(_NUMBER_PATTERN), text).try_cast("double")
    # Infinity minus itself is NaN, so overflow becomes null without a conditional, which would parse twice.
    return nanvl(number + (number - number), lit(None))


def parse_scrubbed_number(text: Column) -> Column:
    """Parse a number after removing every "NaN" or "NA" substring (case-insensitive) left by data providers."""
    return parse_number(replace(replace(lower(text), lit("nan")), lit("na")))


def parse_integer(text: Column) -> Column:
    """Parse a 32-bit integer from digits with an optional sign."""
    return when(text.rlike(_INTEGER_PATTERN), text).try_cast("int")


def parse_date(text: Column) -> Column:
    """Parse a valid ``YYYY-MM-DD`` date, ignoring any suffix that starts with a space or ``T``."""
    return when(text.rlike(_DATE_PATTERN), substring(ltrim(text), 1, 10)).try_cast(
        "date"
    )


def parse_flag(text: Column) -> Column:
    """Return true for values matching ``TRUE_TOKENS`` and false for anything else, including null."""
    return coalesce(trim(lower(text)).isin(*TRUE_TOKENS), lit(False))


def zero_pad(code: Column, width: int) -> Column:
    """Left-pad a code with zeros to ``width``. Null is treated as empty and longer codes are not truncated."""
    text = coalesce(code, lit(""))
    return lpad(text, greatest(length(text), lit(width)), "0")
