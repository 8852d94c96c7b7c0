"""DataFrame helpers for adding result columns while preserving other columns, whatever their names."""

from collections.abc import Callable, Iterator, Mapping
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    lit,
    pmod,
    transform,
    translate,
    xxhash64,
)
from pyspark.sql.types import StructType

from tablelens.llm.arrays import run_start_mask

BYTES_PER_ROW = 64
NUM_SALTS = 1024


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def unused_column_name(df: DataFrame) -> str:
    existing_names = {name.lower() for name in df.columns}
    return next(
        name for suffix in count() if (name := f"_spare_{suffix}") not in existing_names
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if it is used inside a higher-order function."""
    return transform(array(value), lambda bound: func(bound))[0]


def lower_ascii(text: Column) -> Column:
    return translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    temp_col = unused_column_name(df)
    temp_df = df.withColumn(temp_col, struct)
    return temp_df.withColumns(
        {name: col(temp_col)[name] for name in temp_df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def nest_row(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct to avoid name collisions, and add the given columns."""
    return df.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items()),
    )


def unnest_row(df: DataFrame, results: Mapping[str, Column]) -> DataFrame:
    """Restore the columns nested by `nest_row` and append ``results``, replacing columns of the same name."""
    passthrough_names = [
        name for name in df.schema["row"].dataType.names if name.lower() not in results
    ]
    columns = {name: col("row")[name] for name in passthrough_names} | dict(results)
    return df.select(*(column.alias(name) for name, column in columns.items()))


def bounded_slices(values: pa.Array, chunk_size: int) -> Iterator[slice]:
    """Split a text or list column at row boundaries into slices of about ``chunk_size`` bytes or elements."""
    length_func = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    lengths = (
        pc.fill_null(length_func(values), 0).to_numpy().astype(np.int64) + BYTES_PER_ROW
    )
    starts = np.flatnonzero(
        run_start_mask((np.cumsum(lengths) - lengths) // chunk_size)
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(values)])
    )


def release_memory() -> None:
    """Release unused memory to the OS. Python workers are reused across stages and would otherwise retain peak memory."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def chunked_arrow_udf(
    compute: Callable[[pa.Array], list], schema: str, chunk_size: int
) -> Callable[[Column], Column]:
    """Build a struct-valued Arrow UDF. ``compute`` returns the field arrays for each `bounded_slices` chunk of a batch."""
    return_type = StructType.fromDDL(schema)

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            release_memory()
            for row_slice in bounded_slices(batch, chunk_size):
                yield pa.StructArray.from_arrays(
                    compute(batch[row_slice]), return_type.names
                )

    # The UDF is deterministic. It is marked nondeterministic only to stop Spark from re-evaluating it for a filter.
    return arrow_udf(evaluate, return_type).asNondeterministic()


def join_salted(
    facts_df: DataFrame, lookup_df: DataFrame, join_key: str, salt_by: str
) -> DataFrame:
    """Left join two large tables, salting the join key with a hash of the fact column ``salt_by`` to reduce skew.

    Lookup rows are replicated only for the salts that occur with their key, so rare keys add no extra cost.
    """
    salted_facts_df = facts_df.withColumn(
        "salt", pmod(xxhash64(salt_by), lit(NUM_SALTS))
    )
    salted_lookup_df = (
        salted_facts_df.select(join_key, "salt").distinct().join(lookup_df, join_key)
    )
    return salted_facts_df.join(salted_lookup_df, [join_key, "salt"], "left").drop(
        "salt"
    )
