"""Order statistics for sorted arrays. Empty arrays return null."""

from pyspark.sql import Column
from pyspark.sql.functions import ceil, floor, get, shiftright, size


def lower_middle(ordered: Column) -> Column:
    """Return the middle element, or the lower of the two middle elements for an even length."""
    return get(ordered, shiftright(size(ordered) - 1, 1))


def midpoint(low: Column, high: Column) -> Column:
    """Average two numbers, halving each first to avoid overflow."""
    return low / 2 + high / 2


def sorted_median(ordered: Column) -> Column:
    """Return the median, averaging the two middle elements for an even length."""
    return midpoint(lower_middle(ordered), get(ordered, shiftright(size(ordered), 1)))


def sorted_percentile(ordered: Column, fraction: float) -> Column:
    """Return the percentile, interpolating linearly between the two nearest elements."""
    position = (size(ordered) - 1) * fraction
    lower = get(ordered, floor(position).cast("int"))
    upper = get(ordered, ceil(position).cast("int"))
    return lower + (upper - lower) * (position - floor(position))
