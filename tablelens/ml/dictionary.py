"""Sparse one-hot encoding for categorical columns of any cardinality."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    concat,
    from_json,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    to_json,
    unwrap_udt,
    when,
)
from pyspark.sql.types import StructType

from tablelens.functions.arrays import name_at
from tablelens.functions.columns import ColumnOrName, as_column, alias_all
from tablelens.operators.joins import LookupTable
from tablelens.operators.ranking import with_global_row_number
from tablelens.runtime import map_concurrently


def fit_dictionary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row of ``column_name``, ``value`` and ``number`` per distinct non-null value of each column.

    ``number`` is a zero-based feature index, ordered by the given column order and then by code point.
    No value is dropped or merged, and the values are never collected into a single process.
    """
    values = df.select(
        posexplode(array(*(col(name).cast("string") for name in columns))).alias(
            "block", "value"
        )
    )
    indexed = with_global_row_number(
        values.filter(isnotnull("value")).distinct(), ["block", "value"]
    )
    feature_index = (col("position") - 1).cast("int").alias("number")
    return indexed.select(
        name_at("block", columns).alias("column_name"), "value", feature_index
    )


@dataclass(frozen=True)
class SparseEncoding:
    """Applies a dictionary with one join per column: a broadcast join for small lookups, otherwise a salted join."""

    blocks: dict[str, LookupTable]
    n_features: int

    @classmethod
    def from_table(cls, dictionary: DataFrame) -> Self:
        def build_lookup(name: str) -> LookupTable:
            entries = dictionary.filter(col("column_name") == name)
            return LookupTable.of(
                entries.selectExpr("value AS _value", "number AS _number")
            )

        end_offsets = dict(
            dictionary.groupBy("column_name").agg(F.max("number") + 1).collect()
        )
        names = sorted(end_offsets, key=end_offsets.get)
        lookups = map_concurrently(dictionary.sparkSession, build_lookup, names)
        return cls(dict(zip(names, lookups)), max(end_offsets.values(), default=0))

    def transform(self, df: DataFrame, output_col: str = "features") -> DataFrame:
        """Add a sparse one-hot vector to a batch or streaming DataFrame. Null and unseen values set no entry."""
        df = df.withColumn(output_col, array().cast("array<int>"))
        for name, lookup in self.blocks.items():
            df = lookup.join_to(
                df.withColumn("_value", col(name).cast("string")), ["_value"]
            )
            indices = when(isnull("_number"), col(output_col)).otherwise(
                concat(output_col, array("_number"))
            )
            df = df.withColumn(output_col, indices).drop("_value", "_number")
        return df.withColumn(
            output_col, to_sparse_binary_vector(output_col, self.n_features)
        )


def to_sparse_binary_vector(indices: ColumnOrName, size: int) -> Column:
    """Build a sparse MLlib vector with ones at ascending ``indices``. Parsing JSON is the only built-in way to do so."""
    ones = array_repeat(lit(1.0), F.size(indices))
    fields = struct(
        *alias_all(
            {
                "type": lit(0),
                "size": lit(size),
                "indices": as_column(indices),
                "values": ones,
            }
        )
    )
    return from_json(
        to_json(struct(fields.alias("vector"))), StructType().add("vector", VectorUDT())
    )["vector"]


def get_sparse_indices(vector: ColumnOrName) -> Column:
    """Return the indices of a sparse vector's stored entries."""
    return unwrap_udt(vector)["indices"]
