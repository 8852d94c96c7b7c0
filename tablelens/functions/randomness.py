"""Deterministic pseudorandom values generated by hashing a row's key.

A value depends only on the seed, the salt and the key. Unlike ``rand``, it is stable across
task retries and repartitioning. Values with different salts are independent even if they
share a seed, so use a separate salt for each purpose.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, shiftrightunsigned, xxhash64

from tablelens.functions.columns import ColumnOrName

DEFAULT_SEED = 42


def random_bits(seed: int, salt: str, *keys: ColumnOrName) -> Column:
    """Return 64 random bits. The hash is a bijection on 64-bit integers, so distinct bigint keys never collide."""
    return xxhash64(xxhash64(lit(f"{salt}:{seed}"), *keys))


def random_fraction(seed: int, salt: str, *keys: ColumnOrName) -> Column:
    """Return a uniformly distributed double in [0, 1)."""
    return shiftrightunsigned(random_bits(seed, salt, *keys), 11) / float(2**53)


def random_index(
    size: Column | int, seed: int, salt: str, *keys: ColumnOrName
) -> Column:
    """Return a uniformly distributed integer from 0 to ``size - 1``."""
    return pmod(random_bits(seed, salt, *keys), lit(size))
