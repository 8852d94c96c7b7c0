"""Read a directory tree into a DataFrame with one row per file."""

from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    least,
    lit,
    parse_url,
    replace,
    size,
    split,
    substr,
    url_decode,
)

from tablelens.functions.columns import ColumnOrName
from tablelens.runtime import materialize
from tablelens.sources.tables import create_literal_df

FILE_LISTING_SCHEMA = "path string, is_folder boolean, n_bytes bigint"
BYTES_PER_BATCH = 16 * 2**20


def percent_decode(text: ColumnOrName) -> Column:
    """Decode ``%XX`` escapes, preserving plus signs, which ``url_decode`` would convert to spaces."""
    return url_decode(replace(text, lit("+"), lit("%2B")))


def relative_path(spark: SparkSession, root: str, file_uri: ColumnOrName) -> Column:
    """Return the decoded path relative to ``root``, or the file name if ``root`` is the file itself."""
    root_path = spark._jvm.org.apache.hadoop.fs.Path(root)
    depth = (
        root_path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(root_path)
        .depth()
    )
    segments = split(parse_url(file_uri, lit("PATH")), "/")
    start_index = least(lit(depth + 2), size(segments))
    return percent_decode(
        array_join(F.slice(segments, start_index, size(segments)), "/")
    )


def read_files(spark: SparkSession, root: str) -> DataFrame:
    """Return the relative ``file_path``, ``n_bytes`` and ``content`` of every file under ``root``.

    Spark's built-in sources skip names that start with ``.`` or ``_``, such as a camera's
    ``_DSC0001.jpg``. To include them, the executors list the tree breadth-first using PyArrow's
    file systems. A file is opened only if the query uses its content.
    """
    root_path = spark._jvm.org.apache.hadoop.fs.Path(root)
    root_path = root_path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(
        root_path
    )
    file_system, base_path = FileSystem.from_uri(root_path.toUri().toASCIIString())
    max_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def list_directories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for directory in (
            path for batch in batches for path in batch["path"].to_pylist()
        ):
            entries = [
                {
                    "path": entry.path,
                    "is_folder": not entry.is_file,
                    "n_bytes": entry.size or 0,
                }
                for entry in file_system.get_file_info(FileSelector(directory))
                if entry.type in (FileType.File, FileType.Directory)
            ]
            if entries:
                yield pa.RecordBatch.from_pylist(entries)

    @arrow_udf("binary")
    def read_content(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for paths in batches:
            contents, n_bytes = [], 0
            for n_files, path in enumerate(paths.to_pylist(), start=1):
                with file_system.open_input_stream(path, compression=None) as file:
                    contents.append(file.read())
                if (
                    n_bytes := n_bytes + len(contents[-1])
                ) >= BYTES_PER_BATCH or n_files == len(paths):
                    yield pa.array(contents)
                    contents, n_bytes = [], 0

    def repartition_by_path(df: DataFrame, n_rows: int) -> DataFrame:
        return df.repartition(max(1, min(n_rows, max_partitions)), "path")

    level_df = listing_df = create_literal_df(
        spark, [(base_path, True, 0)], FILE_LISTING_SCHEMA
    )
    while n_dirs := level_df.filter("is_folder").count():
        level_df = materialize(
            repartition_by_path(level_df.filter("is_folder"), n_dirs).mapInArrow(
                list_directories, FILE_LISTING_SCHEMA
            )
        )
        listing_df = listing_df.union(level_df)
    files_df = listing_df.filter("NOT is_folder")
    file_path = substr("path", lit(len(base_path.rstrip("/")) + 2)).alias("file_path")
    return repartition_by_path(files_df, files_df.count()).select(
        file_path, "n_bytes", read_content("path").alias("content")
    )
