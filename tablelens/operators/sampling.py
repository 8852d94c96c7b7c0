"""Exact-size sampling, splitting and shuffling.

Every function takes a unique bigint ``key`` and derives its randomness from the key's hash, so
results are deterministic for a given seed regardless of storage layout or task retries.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, sequence, shiftright, when

from tablelens.functions.randomness import (
    DEFAULT_SEED,
    random_bits,
    random_fraction,
    random_index,
)
from tablelens.operators.ranking import (
    SLICE_COLUMN,
    top_n_per_group,
    with_running_total,
)
from tablelens.runtime import materialize

BITS_PER_REFINEMENT = 12
MAX_SORTED_HASHES = 100_000
SLICES_PER_PARTITION = 4


def sample_rows(df: DataFrame, key: str, n: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Sample exactly ``n`` rows without replacement, or return all rows if there are fewer."""
    return df.orderBy(random_bits(seed, "sample", key)).limit(n)


def sample_at_most(
    df: DataFrame, n: int, keys: Sequence[str], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Uniformly downsample to at most ``n`` rows. Rows with equal ``keys`` are sampled together.

    The scan keeps only the lowest random values, so the sort input does not grow with the partition count.
    """
    row_count = df.count()
    if row_count <= n:
        return df
    random_value = random_fraction(seed, "bound", *keys)
    return (
        df.filter(random_value < (n + 10 * math.sqrt(n) + 50) / row_count)
        .orderBy(random_value)
        .limit(n)
    )


def sample_per_group(
    df: DataFrame, key: str, group_cols: Sequence[str], n: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly ``n`` rows per group without replacement. Smaller groups are returned in full."""
    return top_n_per_group(
        df, group_cols, [random_bits(seed, "sample", key)], n, "_draw"
    ).drop("_draw")


def with_shuffled_position(
    df: DataFrame,
    key: str,
    group_cols: Sequence[str] = (),
    seed: int = DEFAULT_SEED,
    position: str = "position",
) -> DataFrame:
    """Add a contiguous, zero-based row index in random order, independently for each group.

    The leading hash bits split each group into evenly sized slices. Rows are sorted only within
    a slice, then offset by the row counts of the preceding slices.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slice_bits = math.ceil(math.log2(num_partitions * SLICES_PER_PARTITION))
    row_hash = random_bits(seed, "shuffle", *group_cols, key)
    sliced_df = df.withColumn(SLICE_COLUMN, shiftright(row_hash, 64 - slice_bits))
    indexed_df = with_running_total(sliced_df, group_cols, row_hash, lit(1))
    return indexed_df.select(*df.columns, (col("running_total") - 1).alias(position))


def sample_with_replacement(
    df: DataFrame, key: str, n: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample ``n`` keys uniformly with replacement, returning a one-based ``draw_no`` and the key.

    Empty input gives an empty result. Only keys are shuffled; join back to the table for other columns.
    """
    keys_df = materialize(df.select(key))
    row_count = keys_df.count()
    draws_df = df.sparkSession.range(1, n + 1 if row_count else 1).toDF("draw_no")
    draws_df = draws_df.withColumn(
        "_position", random_index(max(row_count, 1), seed, "draw", "draw_no")
    )
    indexed_df = with_shuffled_position(keys_df, key, seed=seed, position="_position")
    return draws_df.join(indexed_df, "_position").select("draw_no", key)


def assign_shuffled_batches(
    df: DataFrame, key: str, epochs: int, batch_size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each key a ``position`` and ``batch`` per one-based ``epoch``, reshuffling every epoch."""
    epochs_df = materialize(df.select(key)).select(
        explode(sequence(lit(1), lit(epochs))).alias("epoch"), key
    )
    shuffled_df = with_shuffled_position(epochs_df, key, ["epoch"], seed)
    return shuffled_df.withColumn("batch", expr(f"position div {batch_size:d}"))


def with_folds(
    df: DataFrame,
    key: str,
    num_folds: int,
    strata: Sequence[str] = (),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a random, zero-based ``fold`` column. Within each stratum, fold sizes differ by at most one."""
    if num_folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    indexed_df = with_shuffled_position(df, key, strata, seed, "fold")
    return indexed_df.withColumn("fold", (col("fold") % num_folds).cast("int"))


def _split_label(is_test: Column) -> Column:
    return when(is_test, "test").otherwise("train")


def with_split(
    df: DataFrame, key: str, test_fraction: float = 0.2, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a ``split`` column that is ``test`` with probability ``test_fraction`` and ``train`` otherwise.

    This needs no pass over the data, and each row's assignment is stable as the table grows.
    """
    return df.withColumn(
        "split", _split_label(random_fraction(seed, "split", key) < test_fraction)
    )


def with_exact_split(
    df: DataFrame, key: str, test_fraction: float = 0.2, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Like `with_split`, but assign exactly ``ceil(test_fraction * rows)`` rows to ``test``. No rows are shuffled."""
    return df.withColumn("split", exact_split_column(df, key, test_fraction, seed))


def exact_split_column(
    df: DataFrame, key: str, test_fraction: float = 0.2, seed: int = DEFAULT_SEED
) -> Column:
    """Build the expression for `with_exact_split`. It reproduces the split on any table with the same key."""
    row_hash = random_bits(seed, "split", key)
    cutoff = find_hash_quantile(
        df.select(row_hash.alias("hash")), Fraction(str(test_fraction))
    )
    return _split_label(row_hash <= lit(cutoff).cast("bigint"))


def find_hash_quantile(
    hashes_df: DataFrame, quantile: Fraction, max_sorted: int = MAX_SORTED_HASHES
) -> int | None:
    """Return the ``ceil(quantile * rows)``-th smallest ``hash``, or None if that rank is 0.

    Uses radix selection: each scan counts hashes by twelve more leading bits and keeps the bucket
    containing the target rank. Two scans reduce a trillion rows to a bucket small enough to sort.
    """
    rank, shift = None, 64
    while True:
        shift = max(0, shift - BITS_PER_REFINEMENT)
        prefix = shiftright("hash", shift)
        bucket_counts = sorted(hashes_df.groupBy(prefix).count().collect())
        if rank is None:
            rank = math.ceil(quantile * sum(count for _, count in bucket_counts))
        if rank == 0:
            return None
        for bucket, count in bucket_counts:
            if rank <= count:
                break
            rank -= count
        if shift == 0:
            return bucket
        hashes_df = hashes_df.filter(prefix == bucket)
        if rank <= max_sorted:
            return hashes_df.orderBy("hash").limit(rank).agg(F.max("hash")).first()[0]
