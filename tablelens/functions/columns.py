"""Small helpers for building expressions."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    expr,
    from_json,
    lit,
    struct,
    try_element_at,
)

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, lit(True))


def all_not_null(*columns: str) -> Column:
    """Return true where none of the columns is null. Unlike ``dropna``, this supports predicate pushdown."""
    return expr(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def alias_all(expressions: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key, for use in ``select``, ``agg`` or ``struct``."""
    return [expression.alias(name) for name, expression in expressions.items()]


def number(value: float | None) -> Column:
    """Create a double literal that keeps its type when the value is None."""
    return lit(value).cast("double")


def array_literal(values: Sequence, element_type: str) -> Column:
    """Create an array literal of any length, passed as a single JSON string that Spark constant-folds."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def null_safe_isin(column: ColumnOrName, values: Sequence) -> Column:
    """Test membership, returning false for null so that the negated filter keeps null values."""
    return coalesce(as_column(column).isin(*values), lit(False))


def replace_values(column: ColumnOrName, replacements: Mapping) -> Column:
    """Replace values that exactly match a key of ``replacements`` and leave all others unchanged."""
    column = as_column(column)
    lookup = create_map(
        *(lit(value) for pair in replacements.items() for value in pair)
    )
    return coalesce(try_element_at(lookup, column), column)


def nulls_last_key(*columns: ColumnOrName) -> Column:
    """Build a struct sort key that compares like ``ORDER BY columns NULLS LAST``, for ``min_by`` and ``<``."""
    key_fields = []
    for index, column in enumerate(map(as_column, columns)):
        key_fields += [
            column.isNull().alias(f"missing_{index}"),
            column.alias(f"value_{index}"),
        ]
    return struct(*key_fields)
