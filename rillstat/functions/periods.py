"""Month and season expressions for sampling dates."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import trunc, when, year

# Month numbers of the two seasons being compared.
SUMMER_MONTHS = (6, 7, 8)
WINTER_MONTHS = (12, 1, 2)


def month_start(date_col: Column | str) -> Column:
    """Return the first day of the month."""
    return trunc(date_col, "month")


def month_ordinal(date_col: Column | str) -> Column:
    """Return a month index in which consecutive months differ by one, including across year boundaries."""
    return year(date_col) * 12 + F.month(date_col)


def season(date_col: Column | str) -> Column:
    """Classify a date as ``summer``, ``winter`` or ``other``. Null dates return null."""
    month = F.month(date_col)
    return (
        when(month.isin(*SUMMER_MONTHS), "summer")
        .when(month.isin(*WINTER_MONTHS), "winter")
        .when(month.isNotNull(), "other")
    )


def season_year(date_col: Column | str) -> Column:
    """Return the year, assigning December to the following year so a winter is not split across years."""
    return year(date_col) + (F.month(date_col) == 12).cast("int")
