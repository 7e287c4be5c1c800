"""Helpers for running NumPy and Arrow code on executors in size-bounded batches."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

import sluiceway
from sluiceway.sources import storage

SLICE_BYTES = 4 * 2**20
# Word-level processing uses about 30x the input size in memory, all of it outside the executor heap.
WORD_SLICE_BYTES = 2**20
_ARCHIVE = "sluiceway-tasks.zip"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on all current and future executors without installing it."""
    sc = spark.sparkContext
    package_dir = Path(sluiceway.__file__).parent
    if not package_dir.is_dir() or any(
        name.endswith(_ARCHIVE) for name in sc.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source_file in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source_file.relative_to(package_dir.parent).as_posix(),
                source_file.read_bytes(),
            )
    archive_path = f"{storage.create_scratch_folder(spark, 'library')}/{_ARCHIVE}"
    storage.write_bytes(spark, archive_path, buffer.getvalue())
    sc.addPyFile(archive_path)


def sanitized_text() -> Column:
    """Return the `text` column with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return F.make_valid_utf8(F.coalesce(F.col("text"), F.lit("")))


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, max_bytes: int = SLICE_BYTES
) -> Column:
    """Apply `func` to the `text` column in batches of about `max_bytes`, never splitting a value."""
    ship_package(SparkSession.active())

    @F.arrow_udf(return_type)
    def apply_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slice_by_size(
                pc.binary_length(texts).to_numpy(), max_bytes
            ):
                yield func(texts[row_slice].cast(pa.string()))
        release_memory()

    return apply_in_slices(sanitized_text())


def release_memory() -> None:
    """Release unused Arrow memory to the OS. Workers outlive their tasks and would otherwise hold it while idle."""
    pa.default_memory_pool().release_unused()


def slice_by_size(sizes: np.ndarray, max_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of consecutive rows whose `sizes` sum to at most `max_size`; an oversized row gets its own slice."""
    end_offsets = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    end_offsets, end_offsets[start] - sizes[start] + max_size, "right"
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def lists_from_lengths(
    values: np.ndarray | pa.Array, lengths: np.ndarray
) -> pa.ListArray:
    """Split `values` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def lists_from_row_indices(
    values: np.ndarray | pa.Array, row_indices: np.ndarray, row_count: int
) -> pa.ListArray:
    """Group `values` into one list per row. `row_indices` gives each value's row and must be ascending."""
    return lists_from_lengths(values, np.bincount(row_indices, minlength=row_count))


def flatten_with_row_indices(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened values and the row index of each value."""
    return lists.flatten(), np.repeat(
        np.arange(len(lists)), np.diff(lists.offsets.to_numpy())
    )


def interleave(arrays: list[pa.Array]) -> pa.Array:
    """Interleave equal-length arrays element by element."""
    concatenated = pa.concat_arrays(arrays)
    return concatenated.take(
        np.arange(len(concatenated)).reshape(len(arrays), -1).T.ravel()
    )
