"""Exact, linearly interpolated quantiles of finite values.

Spark's ``percentile`` is also exact, but holds every distinct value of a group in one aggregation buffer.
The functions in this module avoid that.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    floor,
    get,
    inline,
    isnotnull,
    log,
    posexplode,
    signum,
    when,
)

from tablelens.functions.columns import array_literal
from tablelens.operators.ranking import with_running_total

QUARTILES = (0.25, 0.5, 0.75)

# Initial buckets span 1/256 of a value's magnitude, so the full range of doubles needs under a million buckets.
BUCKETS_PER_LOG_UNIT = 256
BUCKETS_PER_REFINEMENT = 16_384


def grouped_quantiles(
    counts: DataFrame, keys: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Compute ``n`` and the ``quantiles`` array per group, for any number of groups of any size.

    ``counts`` must have one row per group and non-null ``value``, with its frequency in ``count``, and
    be partitioned by `range_partition_groups`.
    """
    ranked = with_running_total(counts, keys, "value", col("count"))

    def value_at(rank: Column) -> Column:
        return F.min(when(col("running_total") > rank, col("value")))

    def quantile(probability: float) -> Column:
        rank = (col("group_total") - 1) * probability
        lower = value_at(floor(rank))
        upper = value_at(ceil(rank))
        return lower + (upper - lower) * (rank - floor(rank))

    quantiles = array(*map(quantile, probabilities)).alias("quantiles")
    return (
        ranked.groupBy(*keys, "group_total")
        .agg(quantiles)
        .withColumnRenamed("group_total", "n")
    )


class _Bucket(NamedTuple):
    """A histogram bucket of ``size`` values from ``low`` to ``high``, with ranks starting at ``first_rank``."""

    low: float
    high: float
    first_rank: int
    size: int

    def value_at(self, rank: int) -> float | None:
        """Return the value at ``rank``, or None if the bucket is too coarse to determine it."""
        if rank == self.first_rank or self.low == self.high:
            return self.low
        return self.high if rank == self.first_rank + self.size - 1 else None


def column_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float] = QUARTILES,
    fan_out: int = BUCKETS_PER_REFINEMENT,
) -> dict[str, list[float | None]]:
    """Compute the quantiles of each column's non-null values without sorting or shuffling the input rows.

    The first scan builds a log-scale histogram. Each further scan splits the few buckets that contain
    a target rank into ``fan_out`` finer ones. Two scans are enough for a few million values, three for
    tens of billions and four for a thousand times more; duplicate values only speed up convergence.
    """
    values = df.select(
        posexplode(array(*columns).cast("array<double>")).alias("column", "value")
    )
    values = values.filter(isnotnull("value"))
    magnitude = floor(log(F.abs("value")) * BUCKETS_PER_LOG_UNIT)
    histograms = _compute_histograms(values, "column", signum("value"), magnitude)

    max_ranks = {
        column: sizes.sum().item() - 1 for column, (_, _, sizes) in histograms.items()
    }
    target_ranks = {
        column: [probability * max_rank for probability in probabilities]
        for column, max_rank in max_ranks.items()
    }
    rank_buckets = {
        (column, rank): _find_bucket_for_rank(histograms[column], 0, rank)
        for column, ranks in target_ranks.items()
        for rank in (*map(math.floor, ranks), *map(math.ceil, ranks))
    }
    while unresolved := {
        key: bucket
        for key, bucket in rank_buckets.items()
        if bucket.value_at(key[1]) is None
    }:
        rank_buckets |= _refine_buckets(values, unresolved, fan_out)

    def interpolate(column: int, target_rank: float) -> float:
        lower, upper = (
            rank_buckets[column, rank].value_at(rank)
            for rank in (math.floor(target_rank), math.ceil(target_rank))
        )
        return lower + (upper - lower) * (target_rank - math.floor(target_rank))

    quantiles = {
        columns[column]: [interpolate(column, rank) for rank in ranks]
        for column, ranks in target_ranks.items()
    }
    return {
        column: quantiles.get(column, [None] * len(probabilities)) for column in columns
    }


def _compute_histograms(
    values: DataFrame, series_col: str, *bucket_keys: Column
) -> dict[int, list[np.ndarray]]:
    """Collect the minimum, maximum and size of each series' non-empty buckets in ascending order."""
    stats = [
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        count("*").alias("size"),
    ]
    buckets = (
        values.groupBy(series_col, *bucket_keys)
        .agg(*stats)
        .select(series_col, "low", "high", "size")
        .toArrow()
    )
    series_ids, *stats = (
        column.to_numpy() for column in buckets.sort_by("low").columns
    )
    return {
        series_id: [stat[series_ids == series_id] for stat in stats]
        for series_id in np.unique(series_ids).tolist()
    }


def _find_bucket_for_rank(
    histogram: Sequence[np.ndarray], first_rank: int, rank: int
) -> _Bucket:
    lows, highs, sizes = histogram
    first_ranks = first_rank + sizes.cumsum() - sizes
    index = first_ranks.searchsorted(rank, side="right") - 1
    return _Bucket(*(stat[index].item() for stat in (lows, highs, first_ranks, sizes)))


def _refine_buckets(
    values: DataFrame, rank_buckets: dict[tuple[int, int], _Bucket], fan_out: int
) -> dict[tuple[int, int], _Bucket]:
    """Find a finer bucket for each (column, rank) pair in a single scan."""
    distinct_buckets = sorted(
        {(column, bucket) for (column, _), bucket in rank_buckets.items()}
    )
    ranges_by_column = [[] for _ in range(distinct_buckets[-1][0] + 1)]
    for bucket_id, (column, bucket) in enumerate(distinct_buckets):
        ranges_by_column[column].append(
            {
                "number": bucket_id,
                "start": bucket.low,
                "end": bucket.high,
                "rows": bucket.size,
            }
        )
    ranges = array_literal(
        ranges_by_column,
        "array<struct<number: int, start: double, end: double, rows: bigint>>",
    )

    value, start, end = map(col, ("value", "start", "end"))
    in_range = values.select(value, inline(get(ranges, col("column")))).filter(
        value.between(start, end)
    )
    sub_bucket = when(col("rows") <= fan_out, value).otherwise(
        floor((value - start) / (end - start) * fan_out)
    )
    histograms = _compute_histograms(in_range, "number", sub_bucket)
    return {
        (column, rank): _find_bucket_for_rank(
            histograms[distinct_buckets.index((column, bucket))],
            bucket.first_rank,
            rank,
        )
        for (column, rank), bucket in rank_buckets.items()
    }
