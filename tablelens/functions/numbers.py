"""Numeric expressions for cleaning, rounding, scoring and binning."""

import math
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    floor,
    format_string,
    least,
    lit,
    size,
    try_divide,
    when,
)

from tablelens.functions.columns import ColumnOrName, as_column, array_literal

# Keeps a value on a bin edge or outlier threshold on a consistent side despite floating-point error.
EDGE_TOLERANCE = 1e-9


def is_finite(column: ColumnOrName) -> Column:
    """Return false for both infinities and for NaN, which Spark orders above positive infinity."""
    value = as_column(column)
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(column: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null so that aggregates skip them."""
    return when(is_finite(column), as_column(column))


def round_half_up(column: ColumnOrName, places: int, exact_places: int = 10) -> Column:
    """Round to ``places`` decimal places, with ties going away from zero.

    Rounding to ``exact_places`` first removes floating-point summation error, which could otherwise
    make a mean round up or down depending on the partitioning.
    """
    return F.round(F.round(column, exact_places), places)


def round_half_even(
    column: ColumnOrName, places: int, exact_places: int = 10
) -> Column:
    """Round like `round_half_up`, but with ties going to the nearest even digit (banker's rounding)."""
    return bround(bround(column, exact_places), places)


def ratio_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide, returning 0 if the denominator is 0 or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def weighted_sum(terms: Iterable[tuple[ColumnOrName, float]]) -> Column:
    """Sum the products of ``(column, weight)`` pairs. The result is null if any column is null."""
    return reduce(add, (as_column(column) * weight for column, weight in terms))


def equal_width_bin(
    value: ColumnOrName, low: Column, high: Column, num_bins: Column
) -> Column:
    """Return the index of the value's equal-width bin between ``low`` and ``high``. The last bin includes ``high``."""
    scaled = coalesce(
        try_divide(num_bins * (as_column(value) - low), high - low), lit(0.0)
    )
    return least(num_bins - 1, floor(scaled + EDGE_TOLERANCE)).cast("int")


def right_closed_bin(value: ColumnOrName, edges: Sequence[float]) -> Column:
    """Return the index ``i`` such that ``edges[i] < value <= edges[i + 1]``, or null if the value is out of range."""
    value = as_column(value)
    num_edges_below = size(
        F.filter(array_literal(edges, "double"), lambda edge: edge < value)
    )
    return when((value > edges[0]) & (value <= edges[-1]), num_edges_below - 1)


def format_percent(fraction: ColumnOrName) -> Column:
    """Format a fraction between 0 and 1 as a percentage such as ``62.5%``."""
    return format_string("%.1f%%", bround(as_column(fraction) * 100, 1))
