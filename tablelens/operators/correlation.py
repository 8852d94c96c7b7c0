"""Pearson correlation matrices over pairwise complete rows.

Spark's ``corr`` fails on a constant column, and the dozen running sums that each pair needs
instead are far cheaper to compute per Arrow batch than per row. Each task therefore computes
partial statistics for every pair, which Spark then merges.
"""

from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement, product
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    lit,
    signum,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from tablelens.functions.arrays import index_of, name_at
from tablelens.functions.columns import array_literal


class _CovarianceStats(NamedTuple):
    """Count, means and centred sums of products of two variables. The sums are exactly 0 for a constant."""

    n: float = 0.0
    a: float = 0.0
    b: float = 0.0
    aa: float = 0.0
    bb: float = 0.0
    ab: float = 0.0

    def including(self, a: np.ndarray, b: np.ndarray) -> Self:
        """Return the statistics updated with a batch of rows (Chan, Golub and LeVeque, 1979)."""
        if len(a) == 0:
            return self
        mean_a, mean_b = (values[0] + (values - values[0]).mean() for values in (a, b))
        a, b, delta_a, delta_b = (
            a - mean_a,
            b - mean_b,
            mean_a - self.a,
            mean_b - self.b,
        )
        batch_weight = len(a) / (self.n + len(a))
        return type(self)(
            self.n + len(a),
            self.a + delta_a * batch_weight,
            self.b + delta_b * batch_weight,
            self.aa + a @ a + delta_a * delta_a * self.n * batch_weight,
            self.bb + b @ b + delta_b * delta_b * self.n * batch_weight,
            self.ab + a @ b + delta_a * delta_b * self.n * batch_weight,
        )


def correlations(
    df: DataFrame,
    columns: Sequence[str],
    group_col: str | None = None,
    groups: Sequence[str] = (),
    involving: str | None = None,
) -> DataFrame:
    """Compute the ``correlation`` of every ordered pair of columns over its ``n`` pairwise complete rows.

    With ``group_col``, a full matrix is returned for each value in ``groups``, even if it has no rows.
    ``involving`` keeps only the pairs that include that column. The correlation is null where either
    column is constant.
    """
    pairs = combinations_with_replacement(range(len(columns)), 2)
    pairs = [(i, j) for i, j in pairs if involving in (None, columns[i], columns[j])]
    matrix_ids = range(len(groups) if group_col else 1)
    cells = [
        {"matrix": matrix_id, "i": i, "j": j}
        for matrix_id, (i, j) in product(matrix_ids, pairs)
    ]

    def compute_partial_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        stats = [_CovarianceStats()] * len(cells)
        for batch in batches:
            row_matrix_ids, *variables = (
                column.to_numpy(zero_copy_only=False) for column in batch.columns
            )
            for matrix_id in matrix_ids:
                values = [
                    variable[row_matrix_ids == matrix_id] for variable in variables
                ]
                is_finite = np.isfinite(values)
                for cell, (i, j) in enumerate(pairs, start=matrix_id * len(pairs)):
                    both_finite = is_finite[i] & is_finite[j]
                    stats[cell] = stats[cell].including(
                        values[i][both_finite], values[j][both_finite]
                    )
        yield pa.record_batch(
            [np.arange(len(cells)), *np.transpose(stats)],
            ["cell", *_CovarianceStats._fields],
        )

    rows = df.select(
        index_of(group_col, groups) if group_col else lit(0),
        *(col(name).cast("double") for name in columns),
    )
    partial_stats = rows.toDF("_matrix", *columns).mapInArrow(
        compute_partial_stats,
        "cell bigint"
        + "".join(f", {name} double" for name in _CovarianceStats._fields),
    )
    all_cells = df.sparkSession.range(0, len(cells), 1, 1).toDF("cell")
    upper_triangle = _merge_partial_stats(
        partial_stats.filter(col("n") > 0).unionByName(
            all_cells, allowMissingColumns=True
        )
    )

    coords = array_literal(cells, "struct<matrix: int, i: int, j: int>")[col("cell")]
    symmetric_pairs = array_distinct(
        array(array(coords.i, coords.j), array(coords.j, coords.i))
    )
    return upper_triangle.withColumn("pair", explode(symmetric_pairs)).select(
        *([name_at(coords.matrix, groups).alias(group_col)] if group_col else []),
        name_at(col("pair")[0], columns).alias("column_a"),
        name_at(col("pair")[1], columns).alias("column_b"),
        "n",
        "correlation",
    )


def _merge_partial_stats(partial_stats: DataFrame) -> DataFrame:
    """Merge the per-task statistics into ``n`` and ``correlation`` for each matrix cell."""
    n = col("n")
    cell_window = Window.partitionBy("cell")
    mean_deltas = {
        f"gap_{x}": col(x)
        - F.sum(n * col(x)).over(cell_window) / F.sum(n).over(cell_window)
        for x in "ab"
    }

    def sum_of_products(x: str, y: str) -> Column:
        return F.sum(col(x + y) + n * col(f"gap_{x}") * col(f"gap_{y}"))

    def has_variance(x: str) -> Column:
        return (F.max(x + x) > 0) | (F.min(x) < F.max(x))

    pearson = try_divide(
        sum_of_products("a", "b"),
        sqrt(sum_of_products("a", "a")) * sqrt(sum_of_products("b", "b")),
    )
    clipped = when(F.abs(pearson) > 1, signum(pearson)).otherwise(pearson)
    cells = partial_stats.withColumns(mean_deltas).groupBy("cell")
    correlation = when(has_variance("a") & has_variance("b"), clipped)
    return cells.agg(
        zeroifnull(F.sum(n)).cast("bigint").alias("n"), correlation.alias("correlation")
    )
