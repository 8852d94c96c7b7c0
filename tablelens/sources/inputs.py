"""Read job inputs from Parquet, catalog tables or CSV."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from tablelens.operators.ranking import with_global_row_number
from tablelens.sources import csv
from tablelens.sources.datasets import Dataset, Field
from tablelens.sources.store import Store
from tablelens.sources.tables import enforce_schema, read_parquet

INPUT_FORMATS = ("parquet", "table", "csv")
ROW_ID = Field("row_id", "bigint", required=True)


@dataclass(frozen=True)
class Input:
    """A Parquet path, the name of a catalog ``table``, or a ``csv`` file or directory with headers."""

    location: str
    format: str = "parquet"

    def __post_init__(self):
        if self.format not in INPUT_FORMATS:
            raise ValueError(
                f"format must be one of {INPUT_FORMATS}, not {self.format!r}"
            )

    def read(self, dataset: Dataset, store: Store) -> DataFrame:
        """Read the input and validate it against the dataset's schema.

        CSV is parsed once into the store's ``accepted`` and ``rejected`` tables. Multiline records are
        supported. If the files have no ``row_id``, one is assigned in order of file name and line number.
        """
        spark = store.spark
        if self.format == "parquet":
            return read_parquet(spark, self.location, dataset)
        if self.format == "table":
            return enforce_schema(spark.table(self.location), dataset)
        raw_df = csv.read_records(spark, self.location)
        declares_row_id = any(
            ROW_ID.name in field.spellings for field in dataset.fields
        )
        has_row_ids = (
            dataset.numbered and not declares_row_id and csv.has_column(raw_df, ROW_ID)
        )
        csv_dataset = (
            replace(dataset, fields=(ROW_ID, *dataset.fields), numbered=False)
            if has_row_ids
            else dataset
        )
        parsed_df = csv.parse_records(
            raw_df, csv_dataset, csv.validate_headers(raw_df, csv_dataset)
        )
        accepted_df, _ = csv.publish_records(parsed_df, csv_dataset, store)
        return enforce_schema(
            (
                accepted_df
                if has_row_ids
                else with_global_row_number(accepted_df, csv.LINE_KEY, ROW_ID.name)
            ),
            dataset,
        )
