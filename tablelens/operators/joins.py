"""Joins of a large, possibly skewed table with a lookup table of unknown size."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
)

from tablelens.functions.columns import all_of
from tablelens.runtime import materialize

BROADCAST_BYTES = 64 * 2**20
BYTES_PER_FIELD = 16

# A key outside the HOT_KEYS most frequent accounts for under 0.1% of the rows. Sampling only
# determines which keys are salted; it does not affect the join result.
HOT_KEYS = 1000
HOT_KEY_SAMPLE = 0.01


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    broadcast: bool = False,
) -> DataFrame:
    """Equi-join with null-safe key equality, keeping only the left side's join key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    right = right.withColumnsRenamed(aliases)
    condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    )
    return left.join(F.broadcast(right) if broadcast else right, condition, how).drop(
        *aliases.values()
    )


@dataclass(frozen=True)
class LookupTable:
    """A materialized lookup table and its estimated size, reusable across joins to fact tables."""

    rows: DataFrame
    n_bytes: int

    @classmethod
    def of(cls, df: DataFrame) -> Self:
        """Materialize ``df`` and estimate its in-memory size, including the length of variable-width values."""
        length_exprs = [
            f" + coalesce(octet_length(CAST(`{name}` AS string)), 0)"
            for name, data_type in df.dtypes
            if data_type.startswith(("string", "binary", "array", "map", "struct"))
        ]
        rows = materialize(df)
        row_bytes = f"{BYTES_PER_FIELD * (len(df.columns) + 1)}L{''.join(length_exprs)}"
        return cls(rows, rows.selectExpr(f"sum({row_bytes})").first()[0] or 0)

    def join_to(
        self, facts: DataFrame, keys: Sequence[str], how: str = "left"
    ) -> DataFrame:
        """Join to ``facts`` on null-safe keys; ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``.

        A lookup within `BROADCAST_BYTES` is broadcast, so the facts are not shuffled. Otherwise both sides
        are shuffled and hot keys are salted. Streams are not salted, as the micro-batch size bounds their skew.
        """
        if self.n_bytes <= BROADCAST_BYTES:
            return join_null_safe(facts, self.rows, keys, how, broadcast=True)
        if facts.isStreaming:
            return join_null_safe(facts, self.rows.hint("merge"), keys, how)
        return _join_salted(facts, self.rows, keys, how)


def join_lookup(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``facts`` to a single-use lookup table. See `LookupTable.join_to`."""
    return LookupTable.of(lookup).join_to(facts, keys, how)


def _join_salted(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    n_partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_counts = (
        facts.select(*keys)
        .sample(HOT_KEY_SAMPLE, seed=0)
        .groupBy(*keys)
        .agg(count("*").alias("_rows"))
    )
    top_key_counts = materialize(key_counts.orderBy(desc("_rows")).limit(HOT_KEYS))
    share = col("_rows") / (top_key_counts.agg(F.sum("_rows")).first()[0] or 1)
    hot_keys = top_key_counts.select(
        *keys, ceil(share * n_partitions).cast("int").alias("_splits")
    )
    n_salts = coalesce("_splits", lit(1))

    # Salting by partition ID is deterministic across task retries. Unlike a row hash, it also spreads
    # duplicate rows and does not prevent column pruning.
    salt = spark_partition_id() % n_salts
    all_salts = explode(sequence(lit(0), n_salts - 1))
    facts = (
        join_null_safe(facts, hot_keys, keys, "left", broadcast=True)
        .withColumn("_salt", salt)
        .drop("_splits")
    )
    lookup = (
        join_null_safe(lookup, hot_keys, keys, "left", broadcast=True)
        .withColumn("_salt", all_salts)
        .drop("_splits")
    )
    return join_null_safe(facts, lookup.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def union_with_source(tables: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Union tables by column name, keeping duplicates, and prepend a column with the source table's name."""
    return reduce(
        DataFrame.unionByName,
        (df.select(lit(name).alias(source_col), "*") for name, df in tables.items()),
    )
