"""Maintain and query an application's user table of `id`, `full_name` and `email`.

A request log has the same columns plus `op` and `change_id`, as in `operators.changes`. Jobs that
overwrite the table leave its rows unchanged on failure.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.operators import changes
from sluiceway.operators.grouping import latest_per_key
from sluiceway.operators.json_records import to_json_pages
from sluiceway.operators.ordering import with_row_number
from sluiceway.sources import catalog, storage
from sluiceway.sources.databases import IS_DELETED, Database
from sluiceway.sources.topics import read_parquet_stream
from sluiceway.streaming import sinks
from sluiceway.streaming.layers import LayeredTable
from sluiceway.streaming.runs import StreamRunConfig

log = logging.getLogger(__name__)

REQUEST_SCHEMA = (
    "change_id bigint, op string, id bigint, full_name string, email string"
)

# Deletes take precedence over all updates, and later updates over earlier ones.
_VERSION_ORDER_COLUMNS = (IS_DELETED, "last_change")
_IS_KNOWN = "is_known"


def list_users(spark: SparkSession, database: Database, table: str) -> DataFrame:
    """Return all users in a database table by descending id, with a 1-based row number as `list_no`."""
    # Materialize so the database is read only once, even if row numbering takes multiple passes.
    users = storage.materialize(database.read(spark, table, key="id"), "users")
    return with_row_number(users, F.bitwise_not("id"), "list_no").orderBy("list_no")


def export_pages(users: DataFrame, page_size: int = 1000) -> DataFrame:
    """Paginate users by id range into JSON arrays in the user-list API format."""
    pages = to_json_pages(
        users,
        "id",
        F.struct("id", F.col("full_name").alias("name"), "email"),
        page_size,
    )
    return pages.toDF("page_no", "user_count", "first_id", "last_id", "page_json")


def insert_users(requests: DataFrame, table: str, first_id: int | None = None) -> int:
    """Apply insert requests, assigning ids from `first_id` or after the high-water mark; return the insert count."""
    spark = requests.sparkSession
    users = catalog.read_table(spark, table)
    first_id = (
        _get_id_high_water_mark(users, catalog.read_table_state(spark, table)) + 1
        if first_id is None
        else first_id
    )
    count = catalog.append_to_table(
        changes.build_insert_rows(users, requests, "id", first_id).drop("change_id"),
        table,
    )
    log.info("added %d users to %s", count, table)
    return count


def update_users(requests: DataFrame, table: str) -> None:
    """Apply the latest update request for each user."""
    updates = requests.filter(F.col("op") == changes.EDIT)
    rewrite_table(
        requests.sparkSession,
        table,
        lambda users: changes.update_rows(users, updates, "id", ["change_id"]),
    )


def delete_users(requests: DataFrame, table: str) -> None:
    """Remove every user with a delete request."""
    deletes = requests.filter(F.col("op") == changes.DELETE)
    rewrite_table(
        requests.sparkSession,
        table,
        lambda users: changes.delete_rows(users, deletes, "id"),
    )


def rewrite_table(
    spark: SparkSession, table: str, transform: Callable[[DataFrame], DataFrame]
) -> None:
    """Overwrite the table with `transform` applied to its rows, preserving the `apply_requests` checkpoint."""
    count = catalog.replace_table(
        transform(catalog.read_table(spark, table)),
        table,
        catalog.read_table_state(spark, table),
    )
    log.info("%s now holds %d users", table, count)


def apply_requests(requests: DataFrame, table: str) -> None:
    """Apply inserts, updates and deletes as if they ran sequentially in `change_id` order.

    The last applied request and last assigned id are checkpointed with the table. Later runs resume from
    there, so requests are not reapplied and ids are not reused. The log must therefore be complete up to
    its highest `change_id`; use `follow_requests` for logs that arrive out of order.
    """
    spark = requests.sparkSession
    state = catalog.read_table_state(spark, table)
    if state:
        requests = requests.filter(F.col("change_id") > state["last_change"])
    insert_count_expr = F.count_distinct(
        F.when(F.col("op") == changes.ADD, F.col("change_id"))
    )
    last_change, insert_count = requests.agg(
        F.max("change_id"), insert_count_expr
    ).first()
    if last_change is None:
        return
    users = catalog.read_table(spark, table)
    last_id = _get_id_high_water_mark(users, state)
    updated_df = changes.replay_change_log(
        users,
        changes.build_insert_rows(users, requests, "id", last_id + 1),
        requests,
        "id",
    )
    count = catalog.replace_table(
        updated_df,
        table,
        {"last_change": last_change, "last_id": last_id + insert_count},
    )
    log.info("%s holds %d users after request %d", table, count, last_change)


def push_requests(requests: DataFrame, database: Database, table: str) -> None:
    """Apply update and delete requests to a database table, deduplicated to one change per user."""
    database.change(
        latest_per_key(
            _to_user_versions(requests), ["id"], _VERSION_ORDER_COLUMNS
        ).drop("last_change"),
        table,
        "id",
    )


def init_cdc_table(users: DataFrame, table_path: str) -> None:
    """Seed the CDC table maintained by `follow_requests`. Raises `ValueError` if it already exists."""
    table = _open_cdc_table(users.sparkSession, table_path)
    if table.schema:
        raise ValueError(f"{table_path} holds a table already")
    cdc_defaults = {
        "last_change": F.lit(None).cast("bigint"),
        IS_DELETED: F.lit(False),
        _IS_KNOWN: F.lit(True),
    }
    table.add(users.select("id", "full_name", "email").withColumns(cdc_defaults))


def follow_requests(run: StreamRunConfig, requests_path: str, table_path: str) -> None:
    """Stream updates and deletes from a Parquet directory into a seeded CDC table.

    Late and duplicate requests are tolerated. A delete leaves a tombstone, so updates cannot restore
    the user. Requests for ids that were not seeded have no effect.
    """
    table = _open_cdc_table(run.spark, table_path)
    if not table.schema:
        raise FileNotFoundError(f"no table was seeded at {table_path}")
    versions = _to_user_versions(
        read_parquet_stream(
            run.spark, requests_path, REQUEST_SCHEMA, **run.source_options
        )
    )
    run.feed(users=sinks.layers(versions.withColumn(_IS_KNOWN, F.lit(False)), table))


def followed_users(spark: SparkSession, table_path: str) -> DataFrame:
    """Return the seeded, non-deleted users in a table maintained by `follow_requests`, with their `last_change`."""
    versions = _open_cdc_table(spark, table_path).read()
    return versions.filter(F.col(_IS_KNOWN) & ~F.col(IS_DELETED)).drop(
        _IS_KNOWN, IS_DELETED
    )


def _open_cdc_table(spark: SparkSession, path: str) -> LayeredTable:
    def merge_versions(versions: DataFrame) -> DataFrame:
        latest_df = latest_per_key(
            versions, ["id"], _VERSION_ORDER_COLUMNS, _was_seeded=F.bool_or(_IS_KNOWN)
        )
        return latest_df.drop(_IS_KNOWN).withColumnRenamed("_was_seeded", _IS_KNOWN)

    return LayeredTable(spark, path, merge_versions)


def _to_user_versions(requests: DataFrame) -> DataFrame:
    """Convert update and delete requests to versioned user records, with tombstones for deletes."""
    is_delete = F.col("op") == changes.DELETE
    return requests.filter(
        F.col("op").isin(changes.EDIT, changes.DELETE) & F.col("id").isNotNull()
    ).select(
        "id",
        F.when(~is_delete, F.col("full_name")).alias("full_name"),
        F.when(~is_delete, F.col("email")).alias("email"),
        F.col("change_id").alias("last_change"),
        is_delete.alias(IS_DELETED),
    )


def _get_id_high_water_mark(users: DataFrame, state: dict[str, int]) -> int:
    """Return the highest id in use or assigned by `apply_requests`, even if that user was since deleted."""
    max_id = changes.get_max_key(users, "id")
    return max(max_id, state.get("last_id", max_id))
