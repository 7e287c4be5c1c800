"""Spark session creation and temporary per-job configuration overrides."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every column makes large expressions slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, the one passed to `spark-submit` is used."""
    builder = SparkSession.builder.appName("sluiceway").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply `settings` for the duration of the block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> AbstractContextManager[None]:
    """Like `override_settings`, but skip settings that are already set on the session."""
    return override_settings(
        spark,
        {
            key: value
            for key, value in settings.items()
            if spark.conf.get(key, None) is None
        },
    )


def apply_tuning_defaults(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily apply the project's tuning defaults without overriding explicitly configured values."""
    cores = spark.sparkContext.defaultParallelism
    num_tasks = cores if is_local(spark) else max(2 * cores, shuffle_partitions(spark))
    settings = {
        # Streaming state and key buckets keep the partition count they were created with.
        "spark.sql.shuffle.partitions": str(num_tasks),
        # By default, partition discovery launches one task for every folder it lists.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(num_tasks),
        # The default open cost of 4 MB per file causes skew by packing all the large files into a few tasks.
        "spark.sql.files.openCostInBytes": "512k",
    }
    return apply_default_settings(spark, settings)


def is_local(spark: SparkSession) -> bool:
    """Return whether all executors run on this machine."""
    return spark.sparkContext.master.startswith("local")


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
