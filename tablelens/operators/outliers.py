"""Outlier detection by the interquartile range (IQR) rule, and box plot statistics."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnotnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from tablelens.functions.columns import alias_all, number
from tablelens.functions.numbers import EDGE_TOLERANCE
from tablelens.operators.aggregates import summarize_columns
from tablelens.operators.joins import join_lookup
from tablelens.operators.quantiles import QUARTILES, column_quantiles, grouped_quantiles
from tablelens.operators.ranking import range_partition_groups

IQR_MULTIPLIER = 1.5


@dataclass(frozen=True)
class IqrBounds:
    """Quartiles and the Tukey fences 1.5 IQR below Q1 and above Q3."""

    q1: Column
    median: Column
    q3: Column

    @property
    def lower_fence(self) -> Column:
        return self.q1 - (self.q3 - self.q1) * IQR_MULTIPLIER

    @property
    def upper_fence(self) -> Column:
        return self.q3 + (self.q3 - self.q1) * IQR_MULTIPLIER

    def is_low(self, column: str) -> Column:
        return coalesce(self.lower_fence - col(column) > EDGE_TOLERANCE, lit(False))

    def is_high(self, column: str) -> Column:
        return coalesce(col(column) - self.upper_fence > EDGE_TOLERANCE, lit(False))

    def is_outlier(self, column: str) -> Column:
        """Check whether a value is outside either fence. Nulls and values on a fence are not outliers."""
        return self.is_low(column) | self.is_high(column)

    def figures(self, column: str, frequency: Column) -> dict[str, Column]:
        """Return the aggregates for a box plot. The whiskers end at the most extreme values within the fences."""
        is_outlier = self.is_outlier(column)
        inlier_value = when(~is_outlier, col(column).cast("double"))
        return {
            "n": zeroifnull(F.sum(when(isnotnull(column), frequency))),
            "q1": self.q1,
            "median": self.median,
            "q3": self.q3,
            "whisker_low": F.min(inlier_value),
            "whisker_high": F.max(inlier_value),
            "n_outliers": zeroifnull(F.sum(when(is_outlier, frequency))),
        }


def compute_iqr_bounds(df: DataFrame, columns: Sequence[str]) -> dict[str, IqrBounds]:
    """Compute each column's IQR bounds as literals, so they can be applied to any DataFrame without a join."""
    return {
        column: IqrBounds(*map(number, quartiles))
        for column, quartiles in column_quantiles(df, columns).items()
    }


def list_outliers(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return one row per outlier with its ``measure``, row key, value, fences and ``side``."""

    def build_candidate(column: str, bounds: IqrBounds) -> Column:
        fields = {
            "measure": lit(column),
            key: col(key),
            "value": col(column).cast("double"),
            "lower_fence": bounds.lower_fence,
            "upper_fence": bounds.upper_fence,
            "side": when(bounds.is_low(column), "low").when(
                bounds.is_high(column), "high"
            ),
        }
        return struct(*alias_all(fields))

    candidates = array(
        *(
            build_candidate(column, bounds)
            for column, bounds in compute_iqr_bounds(df, columns).items()
        )
    )
    return df.select(inline(candidates)).filter(isnotnull("side"))


def column_box_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute box plot statistics with one row per ``measure``."""
    bounds = compute_iqr_bounds(df, columns)
    return summarize_columns(
        df, columns, lambda column: bounds[column].figures(column, lit(1)), "measure"
    )


def grouped_box_stats(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute a column's box plot statistics for every group with a non-null value, using per-group fences."""
    values = df.select(*keys, col(column).cast("double").alias("value")).filter(
        isnotnull("value")
    )
    counts = range_partition_groups(
        values.groupBy(*keys, "value").count(), keys, "value"
    )
    quartile_cols = ["_q1", "_median", "_q3"]
    quartiles = {
        name: col("quantiles")[index] for index, name in enumerate(quartile_cols)
    }
    group_quartiles = grouped_quantiles(counts, keys, QUARTILES).select(
        *keys, *alias_all(quartiles)
    )
    aggs = IqrBounds(*map(col, quartile_cols)).figures("value", col("count"))
    return (
        join_lookup(counts, group_quartiles, keys)
        .groupBy(*keys, *quartile_cols)
        .agg(*alias_all(aggs))
        .drop(*quartile_cols)
    )
