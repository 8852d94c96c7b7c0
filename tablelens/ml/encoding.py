"""Numeric encodings for categorical features and class labels."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import batched, starmap
from math import sqrt
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    count,
    exp,
    isnotnull,
    try_divide,
    zeroifnull,
)

from tablelens.functions.columns import array_literal, number
from tablelens.operators.aggregates import category_shares
from tablelens.operators.joins import LookupTable
from tablelens.sources.tables import create_literal_df

# Default cardinality limit where the number of categories determines the output width, as in Spark's pivot.
DEFAULT_MAX_CATEGORIES = 10_000
RUN_LENGTH = 32


@dataclass(frozen=True)
class OneHotEncoding:
    """One-hot encoding with one indicator per category, in sorted order and with no category dropped.

    ``shares`` maps each column's categories to their relative frequency in the training data. A null
    or unseen value sets none of its column's indicators.
    """

    shares: dict[str, dict[str, float]]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        max_categories: int = DEFAULT_MAX_CATEGORIES,
    ) -> Self:
        return cls(category_shares(df, columns, max_categories))

    @property
    def names(self) -> list[str]:
        return [
            f"{column}={value}"
            for column, values in self.shares.items()
            for value in values
        ]

    def indicators(self) -> Column:
        return self._encode("int", lambda indicator, _: indicator)

    def standardised(self) -> Column:
        """Return the standardised indicators, deriving mean and standard deviation from each category's frequency."""
        return self._encode(
            "double",
            lambda indicator, share: (indicator - share)
            / (sqrt(share * (1 - share)) or 1),
        )

    def _encode(
        self, element_type: str, value_fn: Callable[[int, float], float]
    ) -> Column:
        """Encode the categories in chunks, looking up each chunk's values in a small literal array.

        This generates far less code than one comparison per category, and runs faster than a higher-order function.
        """

        def encode_chunk(column: str, chunk: Sequence[tuple[str, float]]) -> Column:
            names = [name for name, _ in chunk]
            lookup = [
                [value_fn(int(name == active), share) for name, share in chunk]
                for active in (None, *names)
            ]
            position = array_position(
                array_literal(names, "string"), col(column).cast("string")
            )
            return array_literal(lookup, f"array<{element_type}>")[
                zeroifnull(position).cast("int")
            ]

        chunks = [
            (column, chunk)
            for column, shares in self.shares.items()
            for chunk in batched(shares.items(), RUN_LENGTH)
        ]
        return concat(array_literal([], element_type), *starmap(encode_chunk, chunks))

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = [
            (position, *entry) for position, entry in enumerate(self.shares.items())
        ]
        return create_literal_df(
            spark, rows, "position int, column_name string, shares map<string, double>"
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> Self:
        return cls(
            {
                row.column_name: dict(sorted(row.shares.items()))
                for row in table.orderBy("position").collect()
            }
        )


@dataclass(frozen=True)
class TargetEncoding:
    """Encodes a high-cardinality column as its mean target, smoothing rare categories towards the global mean.

    ``codes`` remains a distributed table, so cardinality is not limited. Null is treated as a
    category; unseen categories get the ``prior``.
    """

    column: str
    codes: LookupTable
    prior: float | None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        column: str,
        target: str,
        midpoint: int = 20,
        smoothing: float = 10.0,
    ) -> Self:
        """Fit the encoding. A category with ``midpoint`` non-null targets weights its mean and the prior equally."""
        totals = LookupTable.of(
            df.groupBy(column).agg(
                count(target).alias("n"), F.sum(target).alias("total")
            )
        )
        prior = totals.rows.agg(try_divide(F.sum("total"), F.sum("n"))).first()[0]
        weight = 1 / (1 + exp((midpoint - col("n")) / smoothing))
        smoothed_mean = coalesce(
            weight * try_divide("total", "n") + (1 - weight) * number(prior),
            number(prior),
        )
        return cls(
            column,
            replace(
                totals,
                rows=totals.rows.select(column, smoothed_mean.alias("target_code")),
            ),
            prior,
        )

    def transform(self, df: DataFrame, output_col: str) -> DataFrame:
        joined = self.codes.join_to(df, [self.column])
        return joined.withColumn(
            output_col, coalesce("target_code", number(self.prior))
        ).drop("target_code")

    def to_table(self) -> DataFrame:
        return self.codes.rows.withColumn("prior", number(self.prior))

    @classmethod
    def from_table(cls, table: DataFrame) -> Self:
        first_row = table.first()
        return cls(
            table.columns[0],
            LookupTable.of(table.drop("prior")),
            first_row and first_row.prior,
        )


def compute_class_weights(
    df: DataFrame,
    label_col: str,
    within: Sequence[str] = (),
    max_classes: int = DEFAULT_MAX_CATEGORIES,
) -> DataFrame:
    """Return one row per class with ``class_index`` in sorted order, ``n_classes``, ``n_rows`` and ``weight``.

    Weights are balanced: ``weight * n_rows`` is equal for all classes. With ``within``, they are computed
    per group. More than ``max_classes`` classes raise ``ValueError``, so the result is safe to broadcast.
    """
    counts = df.filter(isnotnull(label_col)).groupBy(*within, label_col).count()
    count_rows = counts.orderBy(label_col).take(max_classes + 1)
    if len(count_rows) > max_classes:
        raise ValueError(f"more than {max_classes} classes in {label_col}")
    counts_by_group = {}
    for *group, name, n_rows in count_rows:
        counts_by_group.setdefault(tuple(group), {})[name] = n_rows
    rows = []
    for group, sizes in counts_by_group.items():
        mean_size = sum(sizes.values()) / len(sizes)
        rows += [
            (*group, name, index, len(sizes), n, mean_size / n)
            for index, (name, n) in enumerate(sizes.items())
        ]
    key_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in counts.dtypes[:-1]
    )
    schema = (
        f"{key_schema}, class_index int, n_classes int, n_rows bigint, weight double"
    )
    return create_literal_df(df.sparkSession, rows, schema)
