"""Aggregations for histograms, density curves and scatter plots.

The size of each result depends on its bins or grid, so it can be plotted regardless of input size.
"""

import math
from collections.abc import Mapping, Sequence
from itertools import combinations, starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    exp,
    explode,
    floor,
    inline,
    isnotnull,
    lit,
    posexplode,
    sequence,
    stddev_samp,
    struct,
    when,
)

from tablelens.functions.columns import all_not_null, array_literal, alias_all
from tablelens.functions.numbers import equal_width_bin
from tablelens.operators.joins import join_lookup
from tablelens.operators.profiling import is_non_constant

CELL_TYPE = "struct<feature_x: string, feature_y: string, bin_x: int, bin_y: int>"

# All three are in units of the bandwidth. Binning values into cells 1/32 wide changes a curve by
# about a thousandth of its height at most, and a kernel is below 1e-13 of its peak beyond 8.
GRID_PADDING_BANDWIDTHS = 3
CELL_WIDTH = 1 / 32
KERNEL_CUTOFF = 8


def histograms(df: DataFrame, bins: Mapping[str, int]) -> DataFrame:
    """Count rows in equal-width bins from each column's minimum to its maximum, including empty bins.

    ``bins`` maps a column to its number of bins. A constant column gets a range of width 1.
    """
    values = array(*bins).cast("array<double>")
    bounds = df.agg(*(struct(F.min(column), F.max(column)) for column in bins)).first()
    axes = []
    for (column, n_bins), (low, high) in zip(bins.items(), bounds):
        if low is not None and low == high:
            low, high = low - 0.5, high + 0.5
        axes.append({"measure": column, "size": n_bins, "low": low, "high": high})
    axes = array_literal(axes, "struct<measure:string,size:int,low:double,high:double>")
    axis = axes[col("axis")]
    low, high, n_bins = axis["low"], axis["high"], axis["size"]

    observed = df.select(posexplode(values).alias("axis", "value")).dropna()
    observed = observed.withColumn("bin", equal_width_bin("value", low, high, n_bins))
    all_bins = df.sparkSession.range(0, len(bins), 1, 1).select(
        col("id").cast("int").alias("axis")
    )
    all_bins = all_bins.filter(low.isNotNull()).withColumn(
        "bin", explode(sequence(lit(0), n_bins - 1))
    )
    grouped = observed.unionByName(all_bins, allowMissingColumns=True).groupBy(
        "axis", "bin"
    )

    def bin_edge(index: Column) -> Column:
        return low + index * (high - low) / n_bins

    return grouped.agg(count("value").alias("n_rows")).select(
        axis["measure"].alias("measure"),
        "bin",
        bin_edge(col("bin")).alias("bin_low"),
        bin_edge(col("bin") + 1).alias("bin_high"),
        "n_rows",
    )


def with_bins(
    df: DataFrame,
    columns: Sequence[str],
    n_bins: int,
    keys: Sequence[str] = (),
    least_range: float = 0,
) -> DataFrame:
    """Add ``<column>_bin``, the equal-width bin index between the minimum and maximum of the table or group.

    If the range is at most ``least_range``, the column is treated as constant and all values go in the first bin.
    """
    bounds = {f"_{column}": array(F.min(column), F.max(column)) for column in columns}
    if keys:
        df = join_lookup(df, df.groupBy(*keys).agg(*alias_all(bounds)), keys)
    else:
        global_bounds = df.agg(*alias_all(bounds)).first()
        df = df.withColumns(
            {name: array_literal(global_bounds[name], "double") for name in bounds}
        )
    bin_columns = {}
    for column, name in zip(columns, bounds):
        low, high = col(name)[0], col(name)[1]
        high = when(high - low > least_range, high).otherwise(low)
        bin_columns[f"{column}_bin"] = equal_width_bin(column, low, high, lit(n_bins))
    return df.withColumns(bin_columns).drop(*bounds)


def pair_density(
    df: DataFrame, columns: Sequence[str], n_bins: int = 30, hue: Sequence[str] = ()
) -> DataFrame:
    """Count rows per non-empty grid cell for every pair of columns, skipping rows with a null in any of ``columns``.

    All values of ``hue`` share the same axes.
    """

    def build_cell(x: str, y: str) -> Column:
        return struct(lit(x), lit(y), f"{x}_bin", f"{y}_bin").cast(CELL_TYPE)

    binned = with_bins(df.filter(all_not_null(*columns)), columns, n_bins)
    pairs = binned.select(
        *hue, inline(array(*starmap(build_cell, combinations(columns, 2))))
    )
    return pairs.groupBy("feature_x", "feature_y", *hue, "bin_x", "bin_y").agg(
        count("*").alias("n_rows")
    )


def kernel_density(
    df: DataFrame, columns: Sequence[str], hue: Sequence[str] = (), n_points: int = 200
) -> DataFrame:
    """Compute a Gaussian kernel density estimate per ``feature`` and value of ``hue``, each integrating to 1.

    The bandwidth follows Scott's rule. Values are first binned into narrow cells, so kernels are
    evaluated per cell rather than per row. A constant column has no curve.
    """
    curve_keys = ["feature", *hue]
    values = df.select(*hue, *(col(column).cast("double") for column in columns))
    values = values.unpivot(list(hue), None, "feature", "value").filter(
        isnotnull("value")
    )

    scott_bandwidth = stddev_samp("value") * F.pow(count("*"), -0.2)
    span = (
        F.max("value") - F.min("value") + 2 * GRID_PADDING_BANDWIDTHS * scott_bandwidth
    )
    param_aggs = {
        "n": count("*"),
        "bandwidth": when(is_non_constant("value"), scott_bandwidth),
        "start": F.min("value") - GRID_PADDING_BANDWIDTHS * scott_bandwidth,
        "step": span / (n_points - 1),
    }
    n, bandwidth, start, step = map(col, param_aggs)
    curve_params = (
        values.groupBy(*curve_keys).agg(*alias_all(param_aggs)).filter(bandwidth > 0)
    )

    cells = (
        join_lookup(values, curve_params, curve_keys, "inner")
        .groupBy(
            *curve_keys,
            *param_aggs,
            floor((col("value") - start) / (bandwidth * CELL_WIDTH)).alias("cell"),
        )
        .agg(count("*").alias("weight"), avg("value").alias("centre"))
    )
    x = start + step * col("grid_index")
    distance = (x - col("centre")) / bandwidth
    kernel = when(
        F.abs(distance) < KERNEL_CUTOFF, exp(-distance * distance / 2)
    ).otherwise(0.0)
    kernel_sums = (
        cells.withColumn("grid_index", explode(array_literal(range(n_points), "int")))
        .groupBy(*curve_keys, *param_aggs, "grid_index")
        .agg(F.sum(col("weight") * kernel).alias("mass"))
    )
    density = col("mass") / (n * bandwidth * math.sqrt(2 * math.pi))
    return kernel_sums.select(
        *curve_keys, "grid_index", x.alias("x"), "bandwidth", density.alias("density")
    )
