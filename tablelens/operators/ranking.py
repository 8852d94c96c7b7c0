"""Ranks, row numbers and running totals that never sort a whole table or group in one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    isnull,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from tablelens.functions.columns import ColumnOrName, array_literal, nulls_last_key
from tablelens.operators.joins import join_lookup, union_with_source
from tablelens.runtime import materialize

# monotonically_increasing_id stores the row's index within its partition in this many low bits.
ROW_NUMBER_BITS = 33
SLICE_COLUMN = "_slice"


def top_n(
    df: DataFrame, order_by: Sequence[ColumnOrName], n: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, ranked from 1. Each task emits only its local top ``n``."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn(rank_col, row_number().over(Window.orderBy(*order_by)))
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``n`` rows of each group, ranked from 1.

    Spark applies a window group limit of up to 1,000 both before and after the shuffle, so a skewed
    group shuffles only ``n`` rows per task.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(rank_col) <= n)


def head_and_tail(df: DataFrame, order_by: str, n: int = 5) -> DataFrame:
    """Return the first and last ``n`` rows, with their ``side`` (head or tail) and ``position`` within it."""
    last_rows = df.orderBy(desc(order_by)).limit(n)
    sides = {
        "head": top_n(df, [order_by], n, "position"),
        "tail": top_n(last_rows, [order_by], n, "position"),
    }
    return union_with_source(sides, "side").select("side", "position", *df.columns)


def with_partition_row_index(
    df: DataFrame, partition_col: str, index_col: str
) -> DataFrame:
    """Add each row's partition ID and index within that partition. Materialize the result before reusing it."""
    row_id = monotonically_increasing_id()
    return df.withColumns(
        {
            partition_col: spark_partition_id(),
            index_col: row_id.bitwiseAND(2**ROW_NUMBER_BITS - 1),
        }
    )


def with_global_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], position_col: str = "position"
) -> DataFrame:
    """Number all rows from 1 by ``order_by``, using a distributed sort and per-partition offsets."""
    ordered = materialize(
        with_partition_row_index(df.orderBy(*order_by), "_partition", "_row")
    )
    n_partitions = ordered.rdd.getNumPartitions()
    sizes = (
        dict(ordered.groupBy("_partition").count().collect())
        if n_partitions > 1
        else {}
    )
    offsets = array_literal(
        list(
            accumulate(
                (sizes.get(index, 0) for index in range(n_partitions)), initial=1
            )
        ),
        "bigint",
    )
    return ordered.withColumn(
        position_col, offsets[col("_partition")] + col("_row")
    ).drop("_partition", "_row")


def with_rank_in_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    rank_col: str = "rank",
) -> DataFrame:
    """Number each group's rows from 1 by ``order_by``. Unlike a window, this distributes a large group across tasks."""
    ordered = with_global_row_number(df, [*keys, *order_by], rank_col)
    groups = ordered.groupBy(*keys).agg(
        F.min(rank_col).alias("_first"), count("*").alias("_size")
    )
    ranked = join_lookup(ordered, groups.filter("_size > 1").drop("_size"), keys)
    return ranked.withColumn(
        rank_col, col(rank_col) - coalesce("_first", rank_col) + 1
    ).drop("_first")


def range_partition_groups(
    df: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Add `SLICE_COLUMN`, a partition ID that splits each group into contiguous ranges that fit in one task.

    Rows are range-partitioned by ``keys`` and ``order_by`` together, so only large groups are split.
    """
    return materialize(
        df.repartitionByRange(*keys, order_by).withColumn(
            SLICE_COLUMN, spark_partition_id()
        )
    )


def with_running_total(
    partitioned_df: DataFrame,
    keys: Sequence[str],
    order_by: ColumnOrName,
    weight: Column,
) -> DataFrame:
    """Replace `SLICE_COLUMN` with the ``running_total`` and ``group_total`` of ``weight`` within each group.

    Within a group, `SLICE_COLUMN` must be non-decreasing in ``order_by``. The group-wide window processes
    only one subtotal per slice; the sum of the preceding subtotals becomes each slice's starting offset.
    """
    weighted = partitioned_df.withColumn("_weight", weight)
    group_window = Window.partitionBy(*keys)
    subtotals = weighted.groupBy(*keys, SLICE_COLUMN).agg(
        F.sum("_weight").alias("_weight")
    )
    preceding_total = F.sum("_weight").over(group_window.orderBy(SLICE_COLUMN)) - col(
        "_weight"
    )
    offsets = subtotals.withColumns(
        {"_weight": preceding_total, "_total": F.sum("_weight").over(group_window)}
    )

    is_data_row = isnull("_total")
    running_window = (
        Window.partitionBy(*keys, SLICE_COLUMN)
        .orderBy(is_data_row, order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        "running_total": F.sum("_weight").over(running_window),
        "group_total": F.max("_total").over(running_window),
    }
    with_totals = weighted.unionByName(offsets, allowMissingColumns=True).withColumns(
        totals
    )
    return with_totals.filter(is_data_row).drop(SLICE_COLUMN, "_weight", "_total")


def find_peak_periods(
    periods: DataFrame, keys: Sequence[str], order_by: Sequence[str], score_col: str
) -> DataFrame:
    """Return each group's highest-scoring period, with ``score_before`` and ``score_after`` from adjacent periods.

    Periods are sorted by ``order_by`` with nulls last, and ties go to the earliest. This is equivalent
    to ``lag`` and ``lead``, but uses two aggregations instead of a window, so a group with very
    many periods benefits from map-side partial aggregation.
    """
    periods = materialize(periods.withColumn("_when", nulls_last_key(*order_by)))
    peak = min_by(
        struct(*order_by, score_col, "_when"),
        nulls_last_key(-col(score_col), *order_by),
    )
    peaks = periods.groupBy(*keys).agg(peak.alias("_peak"))
    sort_key = col("_when")
    peak_sort_key = col("_peak._when")
    with_adjacent_scores = (
        join_lookup(periods, peaks, keys)
        .groupBy(*keys, "_peak")
        .agg(
            max_by(score_col, when(sort_key < peak_sort_key, sort_key)).alias(
                "score_before"
            ),
            min_by(score_col, when(sort_key > peak_sort_key, sort_key)).alias(
                "score_after"
            ),
        )
    )
    return with_adjacent_scores.select(
        *keys, "_peak.*", "score_before", "score_after"
    ).drop("_when")
