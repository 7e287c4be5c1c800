"""Read and write a corpus as files of range-coded token ids, ordered by document id.

A dataset is a directory with two tables. `blocks` has one row per block: its document ids and lengths,
and their tokens as one independent, checksummed `range_coder` block. Parquet is only a container, used
for Spark's commit protocol and file system support. `parts` records the starting token offset of each
write task's output. It is written last, so a dataset without it is incomplete.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.llm.range_coder import CorruptBlockError, decode_block, encode_block
from sluiceway.llm.tokenizing import load_tokenizer
from sluiceway.llm.workers import (
    lengths_to_offsets,
    ship_package,
    slice_by_size,
    sanitized_text,
)
from sluiceway.operators.placement import broadcast_if_small
from sluiceway.operators.running import sum_before, with_running
from sluiceway.sources import storage

BLOCK_IDS = 2**21

_BLOCK_SCHEMA = "offset bigint, n_ids bigint, doc_ids array<bigint>, lengths array<bigint>, block binary"
_ROW_GROUP_BYTES = 8 * 2**20


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    block_ids: int = BLOCK_IDS,
) -> None:
    """Tokenize each text, append `end_id`, and write the token ids to a new dataset at `path`.

    No other special token is added, so an empty or null text encodes to just `end_id`. Null document ids
    sort first, and ties are broken by text hash. A block holds whole documents: at most `block_ids`
    tokens, or a single longer document. Fails if the dataset already exists.
    """
    spark = docs.sparkSession
    ship_package(spark)
    definition = storage.read_bytes(spark, tokenizer_path).decode()
    sort_keys = [F.col("doc_id"), F.xxhash64("text")]
    blocks = (
        docs.select(F.col("doc_id").cast("bigint"), sanitized_text().alias("text"))
        # Salt with the partition id so a heavily duplicated row can span several range partitions.
        .withColumn("task", F.spark_partition_id())
        .repartitionByRange(*sort_keys, "task")
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            partial(
                _encode_partition,
                definition=definition,
                end_id=end_id,
                block_ids=block_ids,
            ),
            _BLOCK_SCHEMA,
        )
        .withColumn("part", F.spark_partition_id())
    )
    # Small row groups let readers split the files and keep only a few blocks in memory at a time.
    parquet_options = {
        "parquet.block.size": _ROW_GROUP_BYTES,
        "parquet.page.size.row.check.min": 1,
    }
    blocks.write.options(**parquet_options).parquet(
        f"{path}/blocks", compression="none"
    )

    partition_sizes = (
        _read_blocks(spark, path).groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    )
    partition_offsets = with_running(
        storage.materialize(partition_sizes, "parts"),
        [],
        F.col("part"),
        start=sum_before(F.col("n_ids")),
    )
    partition_offsets.write.parquet(f"{path}/parts")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a token dataset as one row per document: `doc_id`, `start`, `n_tokens` and `ids`.

    `start` is the total token count of all preceding documents. `ids` holds little-endian unsigned
    32-bit integers, ready for `numpy.frombuffer`. A corrupt block fails the read.
    """
    ship_package(spark)
    partition_offsets = spark.read.schema("part int, start bigint").parquet(
        f"{path}/parts"
    )
    blocks = _read_blocks(spark, path).join(
        broadcast_if_small(partition_offsets), "part"
    )
    return blocks.select(
        (F.col("start") + F.col("offset")).alias("start"), "doc_ids", "lengths", "block"
    ).mapInArrow(
        _decode_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _read_blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{_BLOCK_SCHEMA}, part int").parquet(f"{path}/blocks")


def _encode_partition(
    batches: Iterator[pa.RecordBatch], definition: str, end_id: int, block_ids: int
) -> Iterator[pa.RecordBatch]:
    tokenize, vocab_size = load_tokenizer(definition)
    tokenized = (
        pa.table(
            {
                "doc_id": batch["doc_id"][row_slice],
                "ids": tokenize(batch["text"][row_slice].cast(pa.string())),
            }
        )
        for batch in batches
        for row_slice in slice_by_size(pc.binary_length(batch["text"]).to_numpy())
    )
    offset = 0
    for docs in _group_into_blocks(tokenized, block_ids):
        id_lists = docs["ids"].combine_chunks()
        lengths = id_lists.value_lengths().to_numpy().astype(np.int64)
        ids = np.insert(id_lists.flatten().to_numpy(), np.cumsum(lengths), end_id)
        yield pa.record_batch(
            {
                "offset": [offset],
                "n_ids": [len(ids)],
                "doc_ids": pa.ListArray.from_arrays(
                    [0, len(docs)], docs["doc_id"].combine_chunks()
                ),
                "lengths": [lengths + 1],
                "block": [encode_block(ids, max(vocab_size, end_id + 1))],
            }
        )
        offset += len(ids)


def _group_into_blocks(
    tables: Iterator[pa.Table], block_ids: int
) -> Iterator[pa.Table]:
    pending: list[pa.Table] = []
    for table in tables:
        docs = pa.concat_tables([*pending, table])
        *full_slices, last_slice = slice_by_size(
            pc.list_value_length(docs["ids"]).to_numpy() + 1, block_ids
        )
        yield from (docs[row_slice] for row_slice in full_slices)
        pending = [docs[last_slice]]
    yield from pending


def _decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, doc_ids, lengths, block in zip(*batch.columns):
            ids = decode_block(block.as_py())
            offsets = lengths_to_offsets(lengths.values.to_numpy())
            if offsets[-1] != len(ids):
                raise CorruptBlockError(
                    "the documents' lengths do not add up to their block's"
                )
            buffers = [
                None,
                pa.py_buffer((offsets * ids.itemsize).astype(np.int32)),
                pa.py_buffer(ids),
            ]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.values,
                    "start": start.as_py() + offsets[:-1],
                    "n_tokens": lengths.values,
                    "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
                }
            )
