"""Table profiling: data types, missing values, summary statistics and fingerprints."""

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    desc,
    nanvl,
    posexplode,
    row_number,
    stddev_samp,
    try_divide,
    xxhash64,
)
from pyspark.sql.types import NumericType, StringType

from tablelens.functions.arrays import name_at
from tablelens.functions.columns import number
from tablelens.functions.numbers import finite_or_null
from tablelens.operators.aggregates import summarize_columns
from tablelens.operators.quantiles import column_quantiles

FLOATING_TYPES = ("float", "double")


def numeric_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def text_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null in all columns, as the statistics in this package expect."""
    return df.withColumns(
        {
            name: finite_or_null(name)
            for name, data_type in df.dtypes
            if data_type in FLOATING_TYPES
        }
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Return each column's type and missing rate, ranked by most missing. Null and NaN count as missing."""
    dtypes = dict(df.dtypes)
    kinds = dict.fromkeys(numeric_columns(df), "numeric") | dict.fromkeys(
        text_columns(df), "text"
    )
    present_counts = [
        count(nanvl(name, number(None)) if dtypes[name] in FLOATING_TYPES else name)
        for name in dtypes
    ]
    counts = df.agg(
        count("*").alias("total_rows"), array(*present_counts).alias("present")
    )
    missing_count = col("total_rows") - col("present_rows")
    profile = counts.select(
        "total_rows", posexplode("present").alias("index", "present_rows")
    ).select(
        name_at("index", list(dtypes)).alias("column_name"),
        (col("index") + 1).alias("position"),
        name_at("index", list(dtypes.values())).alias("data_type"),
        name_at("index", [kinds.get(name, "other") for name in dtypes]).alias("kind"),
        "total_rows",
        "present_rows",
        missing_count.alias("missing_rows"),
        try_divide(missing_count * 100.0, "total_rows").alias("missing_pct"),
    )
    return profile.withColumn(
        "missing_rank",
        row_number().over(Window.orderBy(desc("missing_rows"), "position")),
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's count, mean, sample standard deviation, minimum, maximum and exact quartiles."""
    quartiles = column_quantiles(df, columns)

    def build_aggs(column: str) -> dict[str, Column]:
        value = col(column).cast("double")
        q1, median, q3 = map(number, quartiles[column])
        return {
            "n": count(value),
            "mean": avg(value),
            "std": stddev_samp(value),
            "min": F.min(value),
            "q1": q1,
            "median": median,
            "q3": q3,
            "max": F.max(value),
        }

    return summarize_columns(df, columns, build_aggs)


def is_non_constant(column: Column | str) -> Column:
    """Aggregate to whether a column has at least two distinct non-null values.

    Variance is unreliable here: rounding errors from merging partial aggregates can make it nonzero for a constant.
    """
    return F.min(column) < F.max(column)


def fingerprint(df: DataFrame, *settings) -> str:
    """Return a short hash of a table's rows and ``settings``, independent of row order, for cache invalidation."""
    n_rows, hash_sum = df.agg(
        count("*"), F.sum(xxhash64("*").cast("decimal(20, 0)"))
    ).first()
    return hashlib.sha256(repr((n_rows, hash_sum, settings)).encode()).hexdigest()[:16]
