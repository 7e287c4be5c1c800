"""Keyed message topics backed by Kafka or a folder of Parquet files.

Both backends use `MESSAGE_SCHEMA`, so every job can run on either. Offsets increase within a
partition and may have gaps.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import ClassVar, Literal, Protocol

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluiceway.functions.text import quoted_col
from sluiceway.sources import storage

MESSAGE_SCHEMA = "topic string, partition_no int, msg_offset bigint, msg_key string, msg_value binary, sent_at timestamp"
PARTITION_COLUMNS = ("topic", "partition_no")
MESSAGE_ID_COLUMNS = (*PARTITION_COLUMNS, "msg_offset")

# A message key is a column expression, a string literal, or None.
MessageKey = Column | str | None

# A stream's starting position. A mapping specifies the starting offset for each partition.
StartingOffsets = Literal["earliest", "latest"] | Mapping[int, int]

KAFKA_FORMAT = "kafka"

# Producer settings that preserve per-partition ordering and deduplicate producer retries.
_IDEMPOTENT_PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.enable.idempotence": "true",
    "kafka.max.in.flight.requests.per.connection": "1",
}


class Topic(Protocol):
    """Interface for a message log. `in_offset_order` indicates whether streams receive messages in offset order."""

    name: str | None
    in_offset_order: ClassVar[bool]

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all currently available messages as a batch."""

    def subscribe(
        self, spark: SparkSession, start: StartingOffsets = "earliest", **options: str
    ) -> DataFrame:
        """Read messages as a stream, passing additional `options` to the source."""

    def end(self, spark: SparkSession) -> StartingOffsets:
        """Return starting offsets that skip existing messages and stay fixed across stream restarts."""

    def send(
        self,
        df: DataFrame,
        value: Column,
        key: MessageKey = None,
        order_by: Sequence[str] = (),
        send_id: str | None = None,
    ) -> int:
        """Send one string or binary message per row and return the count. Raise if any delivery fails.

        Messages with the same key go to the same partition, sorted by the `order_by` columns.
        """


@dataclass(frozen=True)
class FolderTopic:
    """A topic in the Parquet message log at `path`. If `name` is None, reads include all topics."""

    path: str
    name: str | None = None
    partitions: int = 16
    in_offset_order: ClassVar[bool] = False

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all currently available messages as a batch."""
        return self._own(
            spark.read.schema(MESSAGE_SCHEMA).parquet(
                self.path, recursiveFileLookup=True
            )
        )

    def subscribe(
        self, spark: SparkSession, start: StartingOffsets = "earliest", **options: str
    ) -> DataFrame:
        """Read messages as a file stream. Partitions missing from `start` are read from the beginning."""
        messages_df = self._own(
            read_parquet_stream(spark, self.path, MESSAGE_SCHEMA, **options)
        )
        if start == "earliest":
            return messages_df
        offsets_json = json.dumps(self.end(spark) if start == "latest" else dict(start))
        start_offset = F.from_json(F.lit(offsets_json), "map<string,bigint>")[
            F.col("partition_no").cast("string")
        ]
        return messages_df.filter(
            F.coalesce(F.col("msg_offset") >= start_offset, F.lit(True))
        )

    def end(self, spark: SparkSession) -> dict[int, int]:
        """Return the end offset (last offset + 1) of each partition."""
        return get_end_offsets(self.read(spark))

    def send(
        self,
        df: DataFrame,
        value: Column,
        key: MessageKey = None,
        order_by: Sequence[str] = (),
        send_id: str | None = None,
    ) -> int:
        """Atomically append messages and return the count. Concurrent producers are not supported.

        Repeating a committed `send_id` is a no-op that returns 0. Offsets are derived from each row's Spark
        partition and its position within it, so even a single key can be written by many tasks.
        """
        if self.name is None:
            raise ValueError("messages need a named topic")
        spark = df.sparkSession
        attempt_id = uuid.uuid4().hex
        staging_path = f"{self.path}/_draft-{attempt_id}"
        final_path = f"{self.path}/{_send_label(self.name, send_id or attempt_id)}"
        if storage.exists(spark, final_path):
            return 0
        end_offsets = self.end(spark) if storage.exists(spark, self.path) else {}
        df = df.withColumn("_key", F.lit(key).cast("string"))
        if order_by:
            df = _sort_by_key(df, order_by)
        partition_hash = F.when(F.col("_key").isNull(), F.hash("_offset")).otherwise(
            F.hash("_key")
        )
        messages_df = df.withColumn(
            "_offset",
            F.monotonically_increasing_id() + max(end_offsets.values(), default=0),
        ).select(
            F.lit(self.name).alias("topic"),
            F.pmod(partition_hash, F.lit(self.partitions)).alias("partition_no"),
            F.col("_offset").alias("msg_offset"),
            F.col("_key").alias("msg_key"),
            value.cast("binary").alias("msg_value"),
            F.current_timestamp().alias("sent_at"),
        )
        message_count = storage.write_and_count(
            messages_df, lambda writer: writer.parquet(staging_path)
        )
        storage.publish(spark, staging_path, final_path)
        return message_count

    def _own(self, messages_df: DataFrame) -> DataFrame:
        return (
            messages_df
            if self.name is None
            else messages_df.filter(F.col("topic") == self.name)
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka cluster. Requires the Spark Kafka connector on the classpath.

    `options`, such as `minPartitions` or `kafka.security.protocol`, are passed to the connector.
    Completed sends are recorded as commit markers in the `send_log` folder.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    send_log: str | None = None
    in_offset_order: ClassVar[bool] = True

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all currently available messages as a batch."""
        return _from_kafka(
            spark.read.load(format=KAFKA_FORMAT, **self._consumer_options())
        )

    def subscribe(
        self, spark: SparkSession, start: StartingOffsets = "earliest", **options: str
    ) -> DataFrame:
        """Read messages as a stream. Explicit `start` offsets must cover every partition."""
        return _from_kafka(
            spark.readStream.load(
                format=KAFKA_FORMAT, **self._consumer_options(start) | options
            )
        )

    def end(self, spark: SparkSession) -> StartingOffsets:
        """Return "latest". The connector fetches the actual offsets from the brokers and checkpoints them."""
        return "latest"

    def send(
        self,
        df: DataFrame,
        value: Column,
        key: MessageKey = None,
        order_by: Sequence[str] = (),
        send_id: str | None = None,
    ) -> int:
        """Produce messages to Kafka and return the count.

        Using `send_id` requires a `send_log`. Repeating a committed `send_id` is a no-op that returns 0.
        Delivery is at-least-once: the connector does not support transactions, so a partially failed send
        or a task retry can still produce duplicates.
        """
        if send_id and not self.send_log:
            raise ValueError(
                "a send_id needs a send_log folder, in which finished sends to Kafka are recorded"
            )
        spark = df.sparkSession
        marker_path = (
            send_id and f"{self.send_log}/{_send_label(self.name, send_id)}.json"
        )
        if marker_path and storage.exists(spark, marker_path):
            return 0
        df = df.withColumns(
            {"_key": F.lit(key).cast("string"), "_value": value.cast("binary")}
        )
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **_IDEMPOTENT_PRODUCER_OPTIONS,
            **self.options,
        }
        message_count = 0
        for batch_df in _split_into_ordered_batches(df, order_by) if order_by else [df]:
            records_df = batch_df.select(
                F.col("_key").alias("key"), F.col("_value").alias("value")
            )
            message_count += storage.write_and_count(
                records_df,
                lambda writer: writer.save(None, KAFKA_FORMAT, "append", **options),
            )
        if marker_path:
            storage.write_metadata(spark, marker_path, {"messages": message_count})
        return message_count

    def _consumer_options(self, start: StartingOffsets = "earliest") -> dict[str, str]:
        offsets = (
            start if isinstance(start, str) else json.dumps({self.name: dict(start)})
        )
        source_options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": offsets,
        }
        return {**source_options, **self.options}


def open_topic(
    address: str,
    kafka_options: Mapping[str, str] | None = None,
    send_log: str | None = None,
) -> Topic:
    """Return the topic at `kafka://SERVERS#NAME` or `FOLDER#NAME`. A folder without `#NAME` selects all its topics."""
    location, _, name = address.partition("#")
    if not location.startswith("kafka://"):
        return FolderTopic(location, name or None)
    if not name:
        raise ValueError("a Kafka address needs a topic name")
    return KafkaTopic(
        location.removeprefix("kafka://"), name, kafka_options or {}, send_log
    )


def get_end_offsets(messages_df: DataFrame) -> dict[int, int]:
    """Return the end offset (last offset + 1) of each partition of a single topic."""
    return dict(
        messages_df.groupBy("partition_no").agg(F.max("msg_offset") + 1).collect()
    )


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType | str, **options: str
) -> DataFrame:
    """Read a Parquet folder or single file as a stream, including existing and new files regardless of age."""
    if not storage.exists(spark, path):
        raise FileNotFoundError(path)
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, **storage.NO_FILE_AGE_LIMIT_OPTIONS | options
    )
    # Spark requires a folder unless the path is a glob, so build a glob that matches only `path`.
    folder, separator, name = path.rstrip("/").rpartition("/")
    escaped_name = re.sub(r"([][{},*?\\])", r"\\\1", name)
    return reader.parquet(f"{folder}{separator}{{{escaped_name}}}")


def _send_label(topic: str, send_id: str) -> str:
    return (
        "send-" + hashlib.sha256(json.dumps([topic, send_id]).encode()).hexdigest()[:32]
    )


def _sort_by_key(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    # Use the partition ID as the final tiebreaker so that equal rows can be split across range partitions.
    return df.withColumn("_task", F.spark_partition_id()).orderBy(
        "_key", *map(quoted_col, order_by), "_task"
    )


def _split_into_ordered_batches(
    df: DataFrame, order_by: Sequence[str]
) -> Iterator[DataFrame]:
    """Yield batches to send sequentially. Within a batch, each key's rows are sorted in a single task.

    Kafka guarantees ordering only per producer. The sort runs across all tasks, so a key that spans
    several range partitions is sent one range per batch.
    """
    position_columns = {
        "_range": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    sorted_df = storage.materialize(
        _sort_by_key(df, order_by)
        .select("_key", "_value")
        .withColumns(position_columns),
        "sorted",
    )
    # Only the first key of a range partition can also appear in an earlier one. There is one such key per task.
    first_keys_df = sorted_df.groupBy("_range").agg(
        F.min_by("_key", "_place").alias("_opener")
    )
    batch_numbers_df = first_keys_df.withColumn(
        "_turn", F.row_number().over(Window.partitionBy("_opener").orderBy("_range"))
    )
    batch_numbers_df = storage.materialize(batch_numbers_df, "turns")
    joined_df = sorted_df.join(F.broadcast(batch_numbers_df), "_range")
    is_first_key = F.col("_key").eqNullSafe(F.col("_opener"))
    ranges_by_batch = sorted(
        batch_numbers_df.groupBy("_turn").agg(F.collect_list("_range")).collect()
    )
    for batch_filter in (
        ~is_first_key,
        *(
            is_first_key & F.col("_range").isin(range_ids)
            for _, range_ids in ranges_by_batch
        ),
    ):
        yield joined_df.filter(batch_filter).repartition("_range").sortWithinPartitions(
            "_place"
        )


def _from_kafka(records_df: DataFrame) -> DataFrame:
    return records_df.select(
        "topic",
        F.col("partition").alias("partition_no"),
        F.col("offset").alias("msg_offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").alias("msg_value"),
        F.col("timestamp").alias("sent_at"),
    )
