"""Merge-on-read tables that streams update by appending files instead of rewriting them in place.

Each micro-batch is written to a new Parquet folder, called a *layer*. Reads merge the layers, for example
by keeping the latest row per key. A small manifest lists the layers, and each new manifest is committed
by an atomic rename, so a job failure never leaves a batch partially applied.

Recent layers are compacted once their combined row count reaches that of an older layer. Both the number
of layers and the number of rewrites per row therefore grow only logarithmically.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluiceway.functions.text import quoted_col
from sluiceway.sources import storage
from sluiceway.sources.partitions import rebalance_for_write

# A (stream ID, micro-batch ID) pair.
BatchIdentity = tuple[str, int]
Manifest = dict[str, Any]

_LAYERS_PER_MERGE = 4
# A reader's snapshot stays valid as long as fewer than this many commits occur during the read.
_RETAINED_VERSIONS = 16


class LayeredTable:
    """A merge-on-read table stored at `path`. Concurrent writers are not supported.

    `merge_fn` must preserve the input columns and return the same result regardless of how the input was
    previously split and merged. If `partition_by` is set, each layer is partitioned by that column.
    A writer cleans up compacted layers only if it wrote them; other layers are left in place.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge_fn: Callable[[DataFrame], DataFrame],
        partition_by: str | None = None,
    ) -> None:
        self._spark = spark
        self._path = path
        self._merge = merge_fn
        self._partition_by = partition_by
        self._own = storage.PathAllocator(spark)
        self._superseded: dict[int, list[str]] = {}

    @property
    def schema(self) -> StructType | None:
        """The schema of the most recently added DataFrame, or None before the first write."""
        schema_json = self._manifest()["schema"]
        return schema_json and StructType.fromJson(schema_json)

    def has_taken(self, batch: BatchIdentity) -> bool:
        """Return whether this batch, or a later one from the same stream, has been committed."""
        stream_id, batch_id = batch
        return self._manifest()["batches"].get(stream_id, -1) >= batch_id

    def read(self) -> DataFrame:
        """Read the current merged snapshot. Columns missing from a layer are filled with nulls."""
        manifest = self._manifest()
        if manifest["schema"] is None:
            raise FileNotFoundError(f"there is no table at {self._path}")
        df = self._stacked(manifest, manifest["layers"])
        return (
            self._merge(df).select(*map(quoted_col, df.columns))
            if len(manifest["layers"]) > 1
            else df
        )

    def count(self) -> int:
        """Return the merged row count, or 0 before the first write. Scans data only if there are multiple layers."""
        layers = self._manifest()["layers"]
        return (
            self.read().count()
            if len(layers) > 1
            else sum(layer["rows"] for layer in layers)
        )

    def add(
        self, df: DataFrame, batch: BatchIdentity | None = None, replace: bool = False
    ) -> int:
        """Merge `df` into the table, or overwrite it if `replace` is set, and return the new layer's row count.

        Replaying a committed `batch` is a no-op.
        """
        if batch and self.has_taken(batch):
            return 0
        manifest = self._manifest()
        layer = self._write(df)
        layers = ([] if replace else manifest["layers"]) + [layer]
        latest_batch_ids = {**manifest["batches"], **dict([batch] if batch else [])}
        self._compact(
            self._commit(
                {
                    **manifest,
                    "schema": df.schema.jsonValue(),
                    "batches": latest_batch_ids,
                },
                layers,
            )
        )
        return layer["rows"]

    def _compact(self, manifest: Manifest) -> None:
        layers = manifest["layers"]
        row_counts = [layer["rows"] for layer in layers]
        for start in range(len(layers) - _LAYERS_PER_MERGE + 1):
            if row_counts[start] <= sum(row_counts[start + 1 :]):
                self._commit(
                    manifest,
                    [
                        *layers[:start],
                        self._write(self._stacked(manifest, layers[start:])),
                    ],
                )
                return

    def _write(self, df: DataFrame) -> dict[str, Any]:
        merged_df = self._merge(df)
        layer_name = f"layer-{uuid.uuid4().hex}"
        layer_path = self._own.claim(f"{self._path}/{layer_name}")
        partition_column = self._partition_by
        if partition_column:
            with rebalance_for_write(merged_df, partition_column) as rebalanced_df:
                row_count = storage.write_and_count(
                    rebalanced_df,
                    lambda writer: writer.parquet(
                        layer_path, partitionBy=partition_column
                    ),
                )
        else:
            row_count = storage.write_and_count(
                merged_df, lambda writer: writer.parquet(layer_path)
            )
        return {
            "name": layer_name,
            "rows": row_count,
            "schema": merged_df.schema.jsonValue(),
        }

    def _commit(
        self, base_manifest: Manifest, layers: list[dict[str, Any]]
    ) -> Manifest:
        version = base_manifest["version"] + 1
        active_layers = [layer for layer in layers if layer["rows"]]
        manifest = {**base_manifest, "version": version, "layers": active_layers}
        storage.write_metadata(
            self._spark, self._own.claim(self._manifest_path(version)), manifest
        )
        obsolete_paths = [
            f"{self._path}/{layer['name']}"
            for layer in (*base_manifest["layers"], *layers)
            if layer not in active_layers
        ]
        self._superseded[version] = [self._manifest_path(version - 1), *obsolete_paths]
        for path in self._superseded.pop(version - _RETAINED_VERSIONS, []):
            self._own.discard(path)
        return manifest

    def _stacked(self, manifest: Manifest, layers: list[dict[str, Any]]) -> DataFrame:
        def align_schema(df: DataFrame) -> DataFrame:
            schema = StructType.fromJson(manifest["schema"])
            columns = [
                quoted_col(field.name) if field.name in df.columns else F.lit(None)
                for field in schema
            ]
            return df.select(
                [
                    column.cast(field.dataType).alias(field.name)
                    for column, field in zip(columns, schema)
                ]
            )

        def read_layer(layer: dict[str, Any]) -> DataFrame:
            reader = self._spark.read.schema(StructType.fromJson(layer["schema"]))
            return reader.parquet(f"{self._path}/{layer['name']}")

        return reduce(
            DataFrame.union,
            map(align_schema, list(map(read_layer, layers)) or [self._spark.range(0)]),
        )

    def _manifest(self) -> Manifest:
        latest_path = storage.find_last_glob_match(
            self._spark, f"{self._path}/manifests/*.json"
        )
        empty_manifest = {"version": 0, "schema": None, "layers": [], "batches": {}}
        return (
            storage.read_metadata(self._spark, latest_path)
            if latest_path
            else empty_manifest
        )

    def _manifest_path(self, version: int) -> str:
        return f"{self._path}/manifests/{version:020d}.json"
