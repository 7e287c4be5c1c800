"""SentencePiece encoding and decoding of a corpus, with the same results as the SentencePiece library.

Each distinct word in the corpus is segmented once, using the relational lattice in `lattice`. The
most frequent words are then broadcast, since they would be hot keys in a join. Only occurrences of
rare words are joined, and texts are compressed for the shuffle.
"""

from __future__ import annotations

from base64 import b64encode
from collections.abc import Iterator
from dataclasses import replace
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from sluiceway.functions.text import quoted_col
from sluiceway.llm.arrays import nested_literal
from sluiceway.llm.lattice import segment_words
from sluiceway.llm.piece_model import PieceModel, load_model
from sluiceway.llm.workers import (
    SLICE_BYTES,
    WORD_SLICE_BYTES,
    lists_from_row_indices,
    lists_from_lengths,
    apply_text_udf,
    release_memory,
    ship_package,
    slice_by_size,
    sanitized_text,
    flatten_with_row_indices,
)
from sluiceway.session import override_settings
from sluiceway.sources import storage

MAX_COMMON_WORDS = 2**19

# Must match the seed used by Spark's `xxhash64`.
_HASH_SEED = 42
_WRITE_CONF = {
    # A step's shuffle files are no longer needed once its result is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # Cap the batch size, since both the executor and its Python worker hold each batch off-heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(SLICE_BYTES),
}


def build_lexicon(docs: DataFrame, model_path: str) -> DataFrame:
    """Return each distinct `word` in the normalized texts, with its frequency (`uses`) and piece `ids`."""
    spark = docs.sparkSession
    ship_package(spark)
    content = storage.read_bytes(spark, model_path)
    partial_counts = docs.select(sanitized_text()).mapInArrow(
        partial(_count_words, content=content), "word string, uses bigint"
    )
    word_counts = partial_counts.groupBy("word").agg(F.sum("uses").alias("uses"))
    with override_settings(spark, _WRITE_CONF):
        return segment_words(
            storage.materialize(word_counts, "words"), load_model(content)
        )


def encode(
    docs: DataFrame, model_path: str, common_words: int = MAX_COMMON_WORDS
) -> DataFrame:
    """Tokenize each document, replacing `text` with its piece `ids`, without BOS or EOS tokens.

    Empty or null text produces an empty array, and any existing `ids` column is dropped. At most
    `common_words` words are broadcast; this limit affects the query plan but not the result.
    """
    spark = docs.sparkSession
    content = storage.read_bytes(spark, model_path)
    lexicon = build_lexicon(docs, model_path)
    is_common = F.col("uses") >= _find_frequency_cutoff(lexicon, common_words)
    broadcast_index = spark.sparkContext.broadcast(
        _build_hash_index(lexicon.filter(is_common))
    )
    release_memory()

    join_key = F.struct("doc_id", F.xxhash64("text").alias("digest")).alias("key")
    rare_words = apply_text_udf(
        lambda texts: _rare_words(texts, load_model(content), broadcast_index.value),
        "array<string>",
        WORD_SLICE_BYTES,
    )
    # Compute the join key before exploding to avoid rehashing the full text for every word.
    rare_ids_by_doc = (
        docs.select(join_key, rare_words.alias("words"))
        .select("key", F.posexplode_outer("words").alias("place", "word"))
        .join(lexicon.filter(~is_common), "word")
        .groupBy("key")
        .agg(F.sort_array(F.collect_set(F.struct("place", "ids")))["ids"].alias("rare"))
    )
    with override_settings(spark, _WRITE_CONF):
        rare_ids_by_doc = storage.materialize(rare_ids_by_doc, "rare-words")

    @F.arrow_udf("array<int>")
    def assemble_ids(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        decompress = zstandard.ZstdDecompressor().decompress
        for compressed_texts, rare_ids in batches:
            frames = compressed_texts.to_pylist()
            for chunk in slice_by_size(
                np.fromiter(map(zstandard.frame_content_size, frames), np.int64),
                WORD_SLICE_BYTES,
            ):
                texts = pa.array(map(decompress, frames[chunk]), pa.string())
                yield _assemble(
                    texts, rare_ids[chunk], load_model(content), broadcast_index.value
                )
        release_memory()

    passthrough_cols = F.struct(
        *map(quoted_col, docs.drop("text", "ids").columns)
    ).alias("others")
    compressed_docs = docs.select(
        join_key,
        passthrough_cols,
        apply_text_udf(_compress_texts, "binary").alias("packed"),
    )
    joined = compressed_docs.join(rare_ids_by_doc.hint("shuffle_hash"), "key", "left")
    return joined.select("others.*", assemble_ids("packed", "rare").alias("ids"))


def decode_ids(ids: Column, model_path: str) -> Column:
    """Decode an array of ids to text. Return null if the array is null or contains null or out-of-range ids.

    Text round-trips if the model uses byte fallback and does not normalize, except that SentencePiece's
    whitespace marker, U+2581, decodes to a space. Invalid UTF-8 bytes become replacement characters.
    The result is a native expression that references `ids` repeatedly, so pass a column reference.
    """
    model = load_model(storage.read_bytes(SparkSession.active(), model_path))
    piece_bytes = model.spellings()
    # Single bytes may be invalid UTF-8, but Spark allows the cast. They are validated after concatenation.
    vocab = nested_literal(
        [b64encode(piece).decode() for piece in piece_bytes], "array<binary>"
    ).cast("array<string>")
    decoded = F.make_valid_utf8(
        F.array_join(F.transform(ids, lambda piece_id: vocab[piece_id]), "")
    )

    control_ids = [piece_id for piece_id, piece in enumerate(piece_bytes) if not piece]
    first_id = F.when(
        F.get(ids, 0).isin(control_ids),
        F.get(F.array_except(ids, nested_literal(control_ids, "array<int>")), 0),
    )
    first_id = first_id.otherwise(F.get(ids, 0))
    has_space_prefix = vocab[first_id].startswith(" ") & ~first_id.isin(
        model.unknown_id, *model.byte_ids
    )
    text = F.substr(
        decoded,
        F.when(has_space_prefix & F.lit(model.opens_with_space), 2).otherwise(1),
    )
    in_range = (F.size(ids) == 0) | (F.array_min(ids) >= 0) & (
        F.array_max(ids) < len(piece_bytes)
    )
    # Null check: for an absent value, `array_contains` returns null if and only if the array contains a null.
    return F.when(in_range & ~F.array_contains(ids, -1), text)


def _find_frequency_cutoff(lexicon: DataFrame, limit: int) -> int:
    """Return a frequency cutoff (at least 2) that at most `limit` words reach, using a log-scale histogram."""
    buckets = (
        lexicon.groupBy(F.floor(8 * F.log2("uses")).alias("band"))
        .agg(F.max("uses"), F.count("*"))
        .collect()
    )
    total_words = 0
    for _, max_frequency, count in sorted(buckets, reverse=True):
        total_words += count
        if total_words > limit:
            return max_frequency + 1
    return 2


def _build_hash_index(lexicon: DataFrame) -> pa.Table:
    """Collect a bounded subset of the lexicon into a table of `hash`, `word` and `ids`, sorted by hash."""
    return (
        lexicon.select(F.xxhash64("word").alias("hash"), "word", "ids")
        .toArrow()
        .sort_by("hash")
        .combine_chunks()
    )


def _lookup_word_indices(words: pa.Array, hash_index: pa.Table) -> np.ndarray:
    """Return each word's row in a `_build_hash_index` table, or -1. Binary search avoids a full scan per slice."""
    word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    index_hashes = hash_index["hash"].to_numpy()
    hashes = np.fromiter(
        map(xxh64_intdigest, word_bytes, repeat(_HASH_SEED)), np.uint64, len(words)
    ).view(np.int64)
    pending = np.argsort(hashes)
    row_indices = np.full(len(words), -1)
    probes = np.searchsorted(index_hashes, hashes[pending])
    # Resolve hash collisions by probing each entry with the same hash in turn.
    while len(pending):
        hash_matches = probes < len(index_hashes)
        hash_matches[hash_matches] = (
            index_hashes[probes[hash_matches]] == hashes[pending[hash_matches]]
        )
        pending = pending[hash_matches]
        probes = probes[hash_matches]
        word_matches = pc.equal(
            hash_index["word"].take(probes), words.take(pending)
        ).to_numpy()
        row_indices[pending[word_matches]] = probes[word_matches]
        pending = pending[~word_matches]
        probes = probes[~word_matches] + 1
    return row_indices


def _count_words(
    batches: Iterator[pa.RecordBatch], content: bytes
) -> Iterator[pa.RecordBatch]:
    for (texts,) in (batch.columns for batch in batches):
        for chunk in slice_by_size(
            pc.binary_length(texts).to_numpy(), WORD_SLICE_BYTES
        ):
            words = load_model(content).words(texts[chunk].cast(pa.string()))
            yield pa.record_batch(
                {"word": words.distinct, "uses": np.bincount(words.index)}
            )
    release_memory()


def _rare_words(
    texts: pa.Array, model: PieceModel, hash_index: pa.Table
) -> pa.ListArray:
    """Return each text's words that are missing from the common-word index, in their original order."""
    words = model.words(texts)
    is_rare = _lookup_word_indices(words.distinct, hash_index) < 0
    positions = np.flatnonzero(is_rare[words.index])
    return lists_from_lengths(
        words.distinct.take(words.index[positions]),
        np.diff(np.searchsorted(positions, words.bounds)),
    )


def _compress_texts(texts: pa.Array) -> pa.Array:
    return pa.array(
        map(zstandard.ZstdCompressor().compress, texts.cast(pa.binary()).to_pylist()),
        pa.binary(),
    )


def _assemble(
    texts: pa.Array, rare_ids: pa.ListArray, model: PieceModel, hash_index: pa.Table
) -> pa.ListArray:
    """Concatenate the piece ids of each text's words. `rare_ids` supplies the ids for its `_rare_words`."""
    words = model.words(texts)
    ids_type = pa.list_(pa.int32())
    lookup_rows = _lookup_word_indices(words.distinct, hash_index)
    common_rows = pa.array(lookup_rows, mask=lookup_rows < 0)
    rare_positions = np.flatnonzero((lookup_rows < 0)[words.index])
    index = words.index.copy()
    index[rare_positions] = len(common_rows) + np.arange(len(rare_positions))
    word_encodings = [
        hash_index["ids"].take(common_rows).combine_chunks().cast(ids_type),
        rare_ids.flatten().cast(ids_type),
    ]
    sequences = replace(words, index=index).expand(pa.concat_arrays(word_encodings))
    if model.byte_ids:
        return sequences
    # Collapse consecutive unknown characters into a single unknown piece.
    ids, row_indices = flatten_with_row_indices(sequences)
    ids = ids.to_numpy()
    keep_mask = (
        (ids != model.unknown_id)
        | (np.diff(ids, prepend=-1) != 0)
        | (np.diff(row_indices, prepend=-1) != 0)
    )
    return lists_from_row_indices(
        ids[keep_mask], row_indices[keep_mask], len(sequences)
    )
