"""Streaming sinks for `StreamRunConfig.feed`.

Spark replays a micro-batch if the query stopped before committing it. Every sink that persists rows is
idempotent under such a replay. Batches are identified by batch ID, so a new checkpoint requires
new output locations.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from sluiceway.functions.dates import utc_day
from sluiceway.functions.json_values import to_json_text
from sluiceway.sources import catalog, storage
from sluiceway.sources.csv_files import read_export, write_csv, get_write_options
from sluiceway.sources.partitions import filter_to_affected_partitions
from sluiceway.sources.topics import (
    MESSAGE_ID_COLUMNS,
    PARTITION_COLUMNS,
    get_end_offsets,
)
from sluiceway.streaming.layers import BatchIdentity, LayeredTable

log = logging.getLogger(__name__)


def parquet_sink(df: DataFrame, path: str, *partition_by: str) -> DataStreamWriter:
    """Append to a Parquet directory. The sink's metadata log hides uncommitted files from readers."""
    writer = df.writeStream.format("parquet").option("path", path)
    return writer.partitionBy(*partition_by) if partition_by else writer


def csv_sink(df: DataFrame, path: str) -> DataStreamWriter:
    """Append headerless CSV files to a directory, with the same guarantees as `parquet_sink`."""
    return df.writeStream.format("csv").options(**get_write_options(df), path=path)


def table_sink(df: DataFrame, table: str, path: str) -> DataStreamWriter:
    """Append to the external table at `path`, creating it if it does not exist."""
    if not df.sparkSession.catalog.tableExists(table):
        storage.make_folder(df.sparkSession, path)
        catalog.register_external_table(df.sparkSession, table, path, df.schema)
    return parquet_sink(df, path)


def csv_batch_sink(
    df: DataFrame, path: str, count_log: str | None = None
) -> DataStreamWriter:
    """Write each batch to its own directory as headerless CSV and log its row count.

    If `count_log` is set, the counts are also written to that path for `read_batch_counts`.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        row_count = write_csv(batch_df, _batch_folder(path, batch_id), header=False)
        log.info("batch %d added %d rows to %s", batch_id, row_count, path)
        if count_log:
            count_df = batch_df.sparkSession.range(
                row_count, row_count + 1, numPartitions=1
            ).toDF("row_count")
            storage.write_parquet(count_df, _batch_folder(count_log, batch_id))

    return df.writeStream.foreachBatch(write_batch)


def read_csv_batches(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read all rows written by `csv_batch_sink`."""
    storage.make_folder(spark, path)
    return read_export(spark, path, schema, header=False).drop("batch_id")


def read_batch_counts(spark: SparkSession, count_log: str) -> DataFrame:
    """Read the `batch_id` and `row_count` of every batch logged by `csv_batch_sink`."""
    storage.make_folder(spark, count_log)
    return (
        spark.read.schema("row_count bigint, batch_id bigint")
        .parquet(count_log)
        .select("batch_id", "row_count")
    )


def fan_out_sink(
    df: DataFrame,
    outputs: Mapping[str, Callable[[DataFrame], DataFrame]],
    report: Callable[[DataFrame], None] | None = None,
    prepare: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> DataStreamWriter:
    """Apply `prepare` once per batch and write the result to multiple Parquet directories.

    `outputs` maps each path to the transform that selects its data. After the writes, `report` is
    called with the full prepared batch.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with storage.cached(prepare(batch_df)) as prepared_df:
            for path, transform in outputs.items():
                row_count = storage.write_parquet(
                    transform(prepared_df), _batch_folder(path, batch_id)
                )
                log.info("batch %d added %d rows to %s", batch_id, row_count, path)
            if report:
                report(prepared_df)

    return df.writeStream.foreachBatch(write_batch)


def read_fan_out_output(spark: SparkSession, path: str) -> DataFrame:
    """Read one output of `fan_out_sink`. The sink must have processed at least one batch."""
    return spark.read.parquet(path).drop("batch_id")


def console(df: DataFrame, preview: int | None = None) -> DataStreamWriter:
    """Print each row as an untruncated JSON line to its executor's stdout.

    If `preview` is set, the driver instead shows that many rows per batch and the number omitted.
    Spark's built-in console sink would collect the entire batch.
    """

    def print_lines(lines: Iterable[Row]) -> None:
        for (line,) in lines:
            print(f"{line}\n", end="", flush=True)

    def print_batch(batch_df: DataFrame, batch_id: int) -> None:
        if preview is None:
            batch_df.select(
                to_json_text(F.struct("*"), keep_nulls=True)
            ).foreachPartition(print_lines)
        else:
            batch_df.show(preview, truncate=80)
            print(
                f"the preview of batch {batch_id} left out {max(batch_df.count() - preview, 0)} rows"
            )

    return df.writeStream.foreachBatch(print_batch)


def offset_tracking_sink(messages: DataFrame, path: str) -> DataStreamWriter:
    """Record each batch's highest offset per partition, for `read_tracked_offsets`."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        max_offsets_df = batch_df.groupBy(*PARTITION_COLUMNS).agg(
            F.max("msg_offset").alias("msg_offset")
        )
        storage.write_parquet(max_offsets_df, _batch_folder(path, batch_id))

    return messages.select(*PARTITION_COLUMNS, "msg_offset").writeStream.foreachBatch(
        write_batch
    )


def read_tracked_offsets(spark: SparkSession, path: str) -> dict[int, int]:
    """Return the offsets another consumer can resume from, for use as `StreamRunConfig.start`."""
    return get_end_offsets(spark.read.parquet(path))


def running_totals_sink(totals: DataFrame, table: str) -> DataStreamWriter:
    """Overwrite a table on each batch with a low-cardinality aggregation whose state is checkpointed."""
    return foreach_batch_sink(
        totals, lambda batch_df, _: catalog.replace_table(batch_df, table)
    ).outputMode("complete")


def layers(df: DataFrame, table: LayeredTable) -> DataStreamWriter:
    """Merge each batch into a layered table, writing the batch's merged rows without reading existing ones."""
    return foreach_batch_sink(df, table.add)


def summary_merge_sink(
    messages: DataFrame,
    summarize: Callable[[DataFrame], DataFrame],
    table: LayeredTable,
    seen_path: str,
) -> DataStreamWriter:
    """Deduplicate redelivered messages and merge a summary of each batch into a layered table.

    Redeliveries have the same `sent_at`, which must not be null. Seen message IDs are therefore partitioned
    by day at `seen_path`, and each batch reads only the partitions for its days. The stream itself is stateless.
    """
    seen_ids = LayeredTable(
        messages.sparkSession, seen_path, lambda ids: ids, partition_by="sent_day"
    )

    def merge_batch(batch_df: DataFrame, batch_identity: BatchIdentity) -> None:
        with storage.cached(
            batch_df.distinct().withColumn("sent_day", utc_day(F.col("sent_at")))
        ) as distinct_df:
            new_df = distinct_df
            if seen_ids.schema:
                new_df = distinct_df.join(
                    filter_to_affected_partitions(
                        seen_ids.read(), distinct_df, "sent_day"
                    ),
                    list(MESSAGE_ID_COLUMNS),
                    "left_anti",
                )
            # Write the summary before marking messages as seen, so a replay cannot skip unmerged messages.
            table.add(summarize(new_df), batch_identity)
            seen_ids.add(new_df.select(*MESSAGE_ID_COLUMNS, "sent_day"), batch_identity)

    return foreach_batch_sink(messages, merge_batch)


def foreach_batch_sink(
    df: DataFrame, handler: Callable[[DataFrame, BatchIdentity], object]
) -> DataStreamWriter:
    """Call `handler` with each batch and its (query ID, batch ID). The handler must be idempotent."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        handler(
            batch_df,
            (
                batch_df.sparkSession.sparkContext.getLocalProperty(
                    "sql.streaming.queryId"
                ),
                batch_id,
            ),
        )

    return df.writeStream.foreachBatch(process_batch)


def _batch_folder(path: str, batch_id: int) -> str:
    return f"{path}/batch_id={batch_id}"
