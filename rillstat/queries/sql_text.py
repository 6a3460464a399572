"""String parsing fragments for the SQL equivalents of the reports."""

# Tokens treated as missing values in a raw download (exact match).
MISSING_TOKENS_SQL = """(
    '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
    '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
)"""


def present(expr: str) -> str:
    return f"CASE WHEN {expr} NOT IN {MISSING_TOKENS_SQL} THEN {expr} END"


def null_if_blank(expr: str) -> str:
    return f"CASE WHEN trim({expr}, ' ') <> '' THEN {expr} END"


def number(expr: str) -> str:
    cast_expr = f"TRY_CAST(trim({expr}, ' ') AS DOUBLE)"
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND isfinite({cast_expr}) THEN {cast_expr} END"


def integer(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim({expr}, ' ') AS INTEGER) END"


def date(expr: str) -> str:
    date_expr = (
        f"regexp_extract({expr}, '^ *([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})([ T]|$)', 1)"
    )
    return f"CASE WHEN {date_expr} >= '0001' THEN TRY_CAST({date_expr} AS DATE) END"
