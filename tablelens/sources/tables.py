"""Read Parquet and catalog tables in batch or streaming mode."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline
from pyspark.sql.types import StructType

from tablelens.functions.columns import array_literal
from tablelens.sources.datasets import Dataset

# Source types that may be upcast to each declared type.
SAFE_UPCAST_SOURCES = {
    "int": ("tinyint", "smallint"),
    "bigint": ("tinyint", "smallint", "int"),
    "double": ("tinyint", "smallint", "int", "bigint", "float"),
}


class SchemaError(ValueError):
    """Raised when an input does not match its declared columns, types or shape."""


def enforce_schema(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Select and cast the declared columns in schema order, or raise a `SchemaError` listing every mismatch."""
    actual_types = dict(df.dtypes)
    errors = []
    for name, expected_type in dataset.columns.items():
        if name not in actual_types:
            errors.append(f"{name} is missing")
        elif actual_types[name] not in (
            expected_type,
            *SAFE_UPCAST_SOURCES.get(expected_type, ()),
        ):
            errors.append(f"{name} is {actual_types[name]}, expected {expected_type}")
    if errors:
        raise SchemaError(f"{dataset.name}: {'; '.join(errors)}")
    return df.selectExpr(
        *(
            f"CAST({name} AS {expected_type}) AS {name}"
            for name, expected_type in dataset.columns.items()
        )
    )


def read_parquet(spark: SparkSession, path: str, dataset: Dataset) -> DataFrame:
    return enforce_schema(spark.read.parquet(path), dataset)


def load(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    """Read a dataset from a directory that contains one Parquet table per dataset."""
    return read_parquet(spark, dataset.path_in(data_dir), dataset)


def read_stream(
    spark: SparkSession, path: str, dataset: Dataset, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet data from ``path``, a directory or a single file, using the declared schema."""
    reader = spark.readStream.schema(dataset.ddl)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source accepts only directories and globs, so convert the last path segment to a glob.
    return reader.parquet(re.sub(r"([^/]+)/*$", r"{\1}", path))


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Build a small single-partition DataFrame, e.g. of fitted parameters or settings, without a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.range(0, 1, 1, 1).select(
        inline(array_literal(records, struct.simpleString()))
    )
