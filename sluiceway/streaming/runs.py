"""Start, resume and await the queries of a streaming job."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from sluiceway.sources import storage
from sluiceway.sources.topics import StartingOffsets, Topic


@dataclass(frozen=True)
class StreamRunConfig:
    """Run configuration for a streaming job. Reusing the same `checkpoint` folder resumes the job.

    `every` sets the trigger interval, such as `"1 minute"`. Without it, the job processes the available
    data and stops. `start` applies only to the first run and is `"earliest"`, `"latest"`, or a mapping
    from partition to starting offset.

    Micro-batches are limited to `files_per_batch` files or, for Kafka, `messages_per_batch` messages.
    These limits never drop input. Additional `options` are passed through to the source.
    """

    spark: SparkSession
    checkpoint: str
    every: str | None = None
    start: StartingOffsets = "earliest"
    files_per_batch: int = 4096
    messages_per_batch: int = 100_000_000
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @property
    def source_options(self) -> dict[str, str]:
        """The source options for this run. Each source type ignores options that do not apply to it."""
        rate_limits = {
            "maxFilesPerTrigger": str(self.files_per_batch),
            "maxOffsetsPerTrigger": str(self.messages_per_batch),
        }
        return {**rate_limits, **self.options}

    def subscribe(self, topic: Topic) -> DataFrame:
        """Read the topic as a stream from `start`, persisting that position so it stays fixed across restarts."""
        metadata_path = f"{self.checkpoint}/start.json"
        metadata = storage.read_metadata(self.spark, metadata_path)
        if metadata is None:
            metadata = {
                "start": topic.end(self.spark) if self.start == "latest" else self.start
            }
            storage.write_metadata(self.spark, metadata_path, metadata)
        return topic.subscribe(self.spark, metadata["start"], **self.source_options)

    def feed(self, **writers: DataStreamWriter) -> None:
        """Run the writers as concurrent queries with separate checkpoints until all finish or one fails."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        active_queries = []
        try:
            for name, writer in writers.items():
                active_queries.append(
                    writer.trigger(**trigger).start(
                        checkpointLocation=f"{self.checkpoint}/{name}"
                    )
                )
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            for query in active_queries:
                query.stop()
