"""Feature scalers, fitted in one aggregation and applied as literals to batch or streaming DataFrames."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, stddev_pop, struct, try_divide

from tablelens.functions.columns import ColumnOrName, as_column, number
from tablelens.sources.tables import create_literal_df


@dataclass(frozen=True)
class StandardScaler:
    """Subtracts the mean and divides by the population standard deviation. A constant feature becomes 0."""

    names: tuple[str, ...]
    means: tuple[float, ...]
    deviations: tuple[float, ...]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        """Fit each column independently, ignoring nulls."""
        stats = df.agg(
            *(
                struct(avg(name), stddev_pop(name), F.min(name), F.max(name))
                for name in columns
            )
        )
        scaling_params = [
            (low or 0, 1) if low == high else (mean, stddev or 1)
            for mean, stddev, low, high in stats.first()
        ]
        means, deviations = (
            tuple(map(float, values)) for values in zip(*scaling_params)
        )
        return cls(tuple(columns), means, deviations)

    def scale(self, name: str) -> Column:
        index = self.names.index(name)
        return (col(name) - self.means[index]) / self.deviations[index]

    def features(self) -> Column:
        """Return all fitted columns, scaled, as a single array column."""
        return array(*map(self.scale, self.names))

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = zip(range(len(self.names)), self.names, self.means, self.deviations)
        return create_literal_df(
            spark,
            list(rows),
            "position int, feature string, mean double, deviation double",
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> Self:
        _, names, means, deviations = zip(
            *sorted(table.select("position", "feature", "mean", "deviation").collect())
        )
        return cls(names, means, deviations)


@dataclass(frozen=True)
class MinMaxScaler:
    """Maps the fitted minimum to 0 and the maximum to 1; returns null if they are equal."""

    low: float | None
    high: float | None

    @classmethod
    def fit(cls, df: DataFrame, column: str) -> Self:
        return cls(*df.agg(F.min(column), F.max(column)).first())

    def scale(self, column: ColumnOrName) -> Column:
        return try_divide(
            as_column(column) - number(self.low), number(self.high) - number(self.low)
        )

    def unscale(self, column: ColumnOrName) -> Column:
        """Convert back to the original scale. If the fitted column was constant, always return that constant."""
        if self.low == self.high:
            return number(self.low)
        return self.low + as_column(column) * (self.high - self.low)

    def to_table(self, spark: SparkSession) -> DataFrame:
        return create_literal_df(
            spark, [(self.low, self.high)], "low double, high double"
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> Self:
        return cls(*table.select("low", "high").first())
