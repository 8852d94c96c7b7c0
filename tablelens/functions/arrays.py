"""Expressions over feature and probability arrays."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_position,
    array_repeat,
    get,
    lit,
    nullifzero,
    struct,
    transform,
    zip_with,
)

from tablelens.functions.columns import ColumnOrName, as_column, array_literal


def argmax(values: ColumnOrName) -> Column:
    """Return the zero-based index of the first maximum."""
    return (array_position(values, array_max(values)) - 1).cast("int")


def array_mode(values: ColumnOrName) -> Column:
    """Return the most frequent element of a short array (the smallest on ties), or null if the array is empty."""

    def sort_key(value: Column) -> Column:
        return struct(
            (-F.size(F.filter(values, lambda other: other == value))).alias("votes"),
            value.alias("value"),
        )

    return array_min(transform(values, sort_key))["value"]


def name_at(index: ColumnOrName, names: Sequence[str]) -> Column:
    """Return the name at a zero-based index, or null if the index is out of bounds."""
    return get(array_literal(names, "string"), as_column(index))


def index_of(name: ColumnOrName, names: Sequence[str]) -> Column:
    """Return the zero-based index of a name in the list, or null if it is not found."""
    position = array_position(array_literal(names, "string"), as_column(name))
    return (nullifzero(position) - 1).cast("int")


def one_hot(index: ColumnOrName, size: ColumnOrName) -> Column:
    """One-hot encode ``index`` as an array of ``size`` integers. A null index gives all zeros."""
    index = as_column(index)
    zeros = array_repeat(lit(0), as_column(size))
    return transform(zeros, lambda _, position: position.eqNullSafe(index).cast("int"))


def dot_product(values: ColumnOrName, weights: Sequence[float]) -> Column:
    """Compute the dot product of an array column and constant weights."""
    products = zip_with(
        values, array_literal(weights, "double"), lambda value, weight: value * weight
    )
    return aggregate(products, lit(0.0), lambda total, product: total + product)
