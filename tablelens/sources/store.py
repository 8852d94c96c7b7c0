"""Publish results as immutable, versioned Parquet tables.

Every write goes to a new directory ``<root>/<table>/v<version>-<attempt>``, and readers see only
directories that Spark has committed. A failed job therefore leaves the previous result in
place, and a rerun or a replayed streaming batch replaces its rows instead of duplicating them. A
small pointer file tracks the latest version, so a stream does not list its full history in every batch.
"""

import re
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import closing, contextmanager, suppress

from py4j.protocol import Py4JJavaError
from pyspark.ml.util import MLReadable, MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablelens.runtime import (
    literally,
    resolve_hadoop_path,
    map_concurrently,
    new_scratch_path,
)
from tablelens.sources.tables import create_literal_df

VERSION_DIR_PATTERN = re.compile(r"/v(\d+)-\w+$")
LATEST_VERSION_POINTER = "_newest"
BATCHES_PER_COMPACTION = 20


class Store:
    """Versioned tables under one output root, which defaults to a new shared scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or new_scratch_path(spark, "output")).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def versions(
        self, name: str, requested_versions: Iterable[int] | None = None
    ) -> dict[int, str]:
        """Map each committed version of a table to one directory, optionally limited to ``requested_versions``."""
        version_glob = (
            "*"
            if requested_versions is None
            else "{"
            + ",".join(f"{version:08d}" for version in requested_versions)
            + "}"
        )
        file_system, pattern = resolve_hadoop_path(
            self.spark, f"{literally(self.path(name))}/v{version_glob}-*/_SUCCESS"
        )
        version_dirs = sorted(
            marker.getPath().getParent().toString()
            for marker in file_system.globStatus(pattern) or ()
        )
        return {
            int(match[1]): version_dir
            for version_dir in version_dirs
            if (match := VERSION_DIR_PATTERN.search(version_dir))
        }

    def newest(self, name: str) -> tuple[int, str | None]:
        """Return the latest version and its directory, or ``(-1, None)`` if there is none.

        Falls back to a directory listing if the pointer file is missing or partially written.
        """
        file_system, pointer_path = resolve_hadoop_path(
            self.spark, f"{self.path(name)}/{LATEST_VERSION_POINTER}"
        )
        if file_system.exists(pointer_path):
            with suppress(Py4JJavaError), closing(
                file_system.open(pointer_path)
            ) as stream:
                latest_dir = f"{self.path(name)}/{stream.readUTF()}"
                return int(VERSION_DIR_PATTERN.search(latest_dir)[1]), latest_dir
        return max(self.versions(name).items(), default=(-1, None))

    def write(
        self, name: str, df: DataFrame, version: int | None = None, **options: str | int
    ) -> DataFrame:
        """Publish ``df`` as the given table version (by default, the next one) and return the stored rows.

        ``options`` are passed to Spark's Parquet writer.
        """
        return self._read(df.schema, [self.write_folder(name, df, version, **options)])

    def write_folder(
        self, name: str, df: DataFrame, version: int | None = None, **options: str | int
    ) -> str:
        """Publish ``df`` as in `write`, but return the path of the new directory."""
        latest_version, _ = self.newest(name)
        version = max(latest_version, 0) + 1 if version is None else version
        dir_name = f"v{version:08d}-{uuid.uuid4().hex[:12]}"
        writer = df.write.options(**options).option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(f"{self.path(name)}/{dir_name}")
        if version >= latest_version:
            file_system, pointer_path = resolve_hadoop_path(
                self.spark, f"{self.path(name)}/{LATEST_VERSION_POINTER}"
            )
            with closing(file_system.create(pointer_path, True)) as stream:
                stream.writeUTF(dir_name)
        return f"{self.path(name)}/{dir_name}"

    def write_all(
        self, tables: Mapping[str, DataFrame], version: int | None = None
    ) -> dict[str, DataFrame]:
        """Publish several independent tables concurrently."""
        stored_dfs = map_concurrently(
            self.spark, lambda name: self.write(name, tables[name], version), tables
        )
        return dict(zip(tables, stored_dfs))

    def read(self, name: str) -> DataFrame:
        """Read the latest version of a table."""
        _, latest_dir = self.newest(name)
        if latest_dir is None:
            raise FileNotFoundError(f"no complete table at {self.path(name)}")
        return self.spark.read.parquet(literally(latest_dir))

    def read_version(self, name: str, schema: str, version: int) -> DataFrame:
        """Read one version of a table. A negative version means "not written yet" and returns no rows."""
        if version < 0:
            return self._read(schema, [])
        latest_version, latest_dir = self.newest(name)
        return self._read(
            schema,
            [
                (
                    latest_dir
                    if version == latest_version
                    else self.versions(name, [version])[version]
                )
            ],
        )

    def read_all(self, name: str, schema: str) -> DataFrame:
        """Read every committed version, including any whose writer crashed before updating the pointer."""
        return self._read(schema, self.versions(name).values())

    def read_appended(self, name: str, schema: str) -> DataFrame:
        """Read an append-only table with one version per micro-batch, combining compacted and later versions."""
        compacted_versions = self.versions(f"{name}/compacted")
        return self._read(schema, compacted_versions.values()).union(
            self.read_after(name, schema, max(compacted_versions, default=-1))
        )

    def read_after(self, name: str, schema: str, version: int) -> DataFrame:
        return self._read(
            schema,
            self.versions(name, range(version + 1, self.newest(name)[0] + 1)).values(),
        )

    def compact(
        self, name: str, schema: str, batch_id: int, every: int = BATCHES_PER_COMPACTION
    ) -> None:
        """Compact small files for `read_appended` once ``every`` uncompacted batches have accumulated."""
        last_compacted_batch, _ = self.newest(f"{name}/compacted")
        if batch_id - last_compacted_batch >= every:
            self.write(
                f"{name}/compacted",
                self.read_after(name, schema, last_compacted_batch).hint("rebalance"),
                batch_id,
            )

    def write_model(self, name: str, model: MLWritable | None) -> None:
        """Save an MLlib model in a new directory, then publish a one-row table that points to it."""
        model_dir = None
        if model is not None:
            model_dir = f"model-{uuid.uuid4().hex[:12]}"
            model.save(f"{self.path(name)}/{model_dir}")
        self.write(name, create_literal_df(self.spark, [(model_dir,)], "folder string"))

    def read_model(self, name: str, model_type: type[MLReadable]):
        model_dir = self.read(name).first().folder
        return model_dir and model_type.load(
            literally(f"{self.path(name)}/{model_dir}")
        )

    @contextmanager
    def write_bundle(self, name: str) -> Iterator["Store"]:
        """Yield a new store whose tables are published atomically when the ``with`` block exits successfully."""
        bundle_dir = f"bundle-{uuid.uuid4().hex[:12]}"
        yield Store(self.spark, f"{self.path(name)}/{bundle_dir}")
        self.write(
            name, create_literal_df(self.spark, [(bundle_dir,)], "folder string")
        )

    def read_bundle(self, name: str) -> "Store":
        """Return the latest committed bundle as a snapshot that is unaffected by later bundles."""
        return Store(self.spark, f"{self.path(name)}/{self.read(name).first().folder}")

    def _read(self, schema: StructType | str, paths: Iterable[str]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*map(literally, paths))


class SnapshotStore:
    """Snapshots of a large intermediate table where only the latest needs to be retained.

    Once a snapshot is committed, the previous one written by this instance is deleted. Snapshots
    from earlier runs are kept.
    """

    def __init__(self, store: Store, name: str):
        self.store = store
        self.name = name
        self._own_folder = None

    def latest(self, max_version: int) -> DataFrame | None:
        version_dirs = self.store.versions(self.name)
        version = max(
            (version for version in version_dirs if version <= max_version),
            default=None,
        )
        return (
            None
            if version is None
            else self.store.spark.read.parquet(literally(version_dirs[version]))
        )

    def write(self, df: DataFrame, version: int) -> None:
        previous_dir, self._own_folder = self._own_folder, self.store.write_folder(
            self.name, df, version
        )
        if previous_dir:
            file_system, path = resolve_hadoop_path(self.store.spark, previous_dir)
            file_system.delete(path, True)
