"""Queries over the raw CSV feeds in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring_index
from tablelens.sources.csv import infer_types
from tablelens.sources.datasets import CSV_LINES
from tablelens.sources.inputs import Input
from tablelens.sources.store import Store
from tablelens.sources.tables import load


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each CSV column, exposing numeric columns that contain malformed values."""
    return infer_types(
        load(spark, data_dir, CSV_LINES), substring_index("file_name", "/", 1)
    )
