"""Utilities for Hadoop-compatible file systems and scratch storage shared by all executors."""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from sluiceway.session import is_local

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# By default, a file stream ignores files more than a week older than the latest file it has seen.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "3650000d"}


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def has_glob_match(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or folder matches the glob pattern."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return bool(file_system.globStatus(hadoop_path))


def find_last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the lexicographically last path matching the glob pattern, or None if nothing matches."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, pattern)
    matches = file_system.globStatus(hadoop_path)
    return matches[len(matches) - 1].getPath().toString() if matches else None


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the folder and its parents unless `path` already exists."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        file_system.mkdirs(hadoop_path)


def publish(spark: SparkSession, draft: str, path: str) -> None:
    """Atomically rename a staged file or folder to `path` so that readers never see partial output."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    if file_system.exists(hadoop_path) or not file_system.rename(
        _get_filesystem_and_path(spark, draft)[1], hadoop_path
    ):
        raise OSError(f"could not publish {draft} as {path}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create a small file with the given content."""
    staging_path = f"{path}.{uuid.uuid4().hex}"
    file_system, hadoop_path = _get_filesystem_and_path(spark, staging_path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    publish(spark, staging_path, path)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the contents of a small file."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_metadata(spark: SparkSession, path: str, note: dict[str, Any]) -> None:
    """Write a small metadata dictionary, such as offsets, to a new JSON file."""
    write_bytes(spark, path, json.dumps(note).encode())


def read_metadata(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Read metadata written by `write_metadata`, or return None if the file does not exist."""
    return json.loads(read_bytes(spark, path)) if exists(spark, path) else None


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder in shared storage and return its path. It is deleted on application exit."""
    path = f"{_get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return qualify_path(spark, path)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to scratch storage and read them back.

    This truncates the lineage and freezes values that depend on partitioning. Unlike cached blocks, the
    files survive executor loss.
    """
    path = create_scratch_folder(rows.sparkSession, label)
    rows.write.parquet(path, "append")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame for the duration of the context. Lost cache blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


class PathAllocator:
    """Reserves unused paths and restricts deletion to the paths it reserved."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark, self._claimed = spark, set[str]()

    def claim(self, path: str) -> str:
        """Reserve `path` for a new file or folder. The path must not already exist."""
        if exists(self._spark, path):
            raise FileExistsError(path)
        self._claimed.add(path)
        return path

    def discard(self, path: str) -> None:
        """Delete `path` only if this allocator reserved it."""
        if path in self._claimed:
            self._claimed.remove(path)
            file_system, hadoop_path = _get_filesystem_and_path(self._spark, path)
            file_system.delete(hadoop_path, True)


def refresh_file_listing(rows: DataFrame) -> DataFrame:
    """Return the DataFrame with a refreshed file listing. Spark otherwise reuses the initial listing."""
    rows._jdf.queryExecution().analyzed().refresh()
    return rows.select("*")


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. Only accurate enough for tuning."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def write_and_count(
    rows: DataFrame, write_fn: Callable[[DataFrameWriter], None]
) -> int:
    """Call `write_fn` with the DataFrame's writer and return the row count without a second scan."""
    observation = Observation()
    write_fn(rows.observe(observation, F.count("*").alias("rows")).write)
    return observation.get["rows"]


def write_parquet(rows: DataFrame, path: str) -> int:
    """Overwrite a Parquet folder and return the number of rows written."""
    return write_and_count(rows, lambda writer: writer.parquet(path, "overwrite"))


def _get_shared_folder(spark: SparkSession) -> str:
    spark_context = spark.sparkContext
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or spark_context.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    spark_context.setCheckpointDir(tempfile.mkdtemp(prefix="sluiceway-"))
    return spark_context.getCheckpointDir()


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
