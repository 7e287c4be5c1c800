"""Bulk inserts, updates and deletes on a table with a unique key.

Each function returns the new rows; `sources.catalog.replace_table` stores them. Changes are reduced
to one row per key before they meet the table, so a much-changed key costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluiceway.functions.text import named
from sluiceway.operators.grouping import busiest_keys, latest_per_key
from sluiceway.operators.ordering import number_rows
from sluiceway.operators.running import next_position, sum_before, with_running

# A change log has the table's columns, the kind of request in `op`, and its order in `change_id`.
ADD, EDIT, DELETE = "add", "edit", "delete"


def highest_key(table: DataFrame, key: str) -> int:
    """The highest value of an integer key, or 0 in an empty table."""
    return table.agg(F.coalesce(F.max(key), F.lit(0))).first()[0]


def new_rows(table: DataFrame, log: DataFrame, key: str, first_key: int) -> DataFrame:
    """The log's adds as table rows keyed from `first_key` in request order, with their `change_id`."""
    adds = (
        log.filter(F.col("op") == ADD)
        .select("change_id", *map(named, _values(table, key)))
        .distinct()
    )
    return number_rows(adds, F.col("change_id"), key, first_key).select(
        *map(named, table.columns), "change_id"
    )


def update_rows(
    table: DataFrame, edits: DataFrame, key: str, order: Sequence[str]
) -> DataFrame:
    """Set all other columns from each key's last edit, also to null. Unknown keys change nothing."""
    last = latest_per_key(
        edits.select(key, *order, _record(table, key).alias("_edit")), [key], order
    )
    return _unpack(
        table.join(last.select(key, "_edit"), key, "left"), table, key, F.col("_edit")
    )


def delete_rows(table: DataFrame, doomed: DataFrame, key: str) -> DataFrame:
    """Remove the rows whose key is in `doomed`. Null, unknown and repeated keys do no harm."""
    return table.join(doomed.select(key).distinct(), key, "left_anti").select(
        *map(named, table.columns)
    )


def upsert_rows(table: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Replace the rows whose key is in `incoming`, which has one row per key, and add the rest."""
    return _unpack(
        table.join(
            incoming.select(key, _record(table, key).alias("_new")), key, "full"
        ),
        table,
        key,
        F.col("_new"),
    )


def look_up(table: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """One row per distinct non-null key in `wanted`, with `is_found` and the table's values."""
    keys = wanted.select(key).filter(F.col(key).isNotNull()).distinct()
    found = keys.join(table.withColumn("is_found", F.lit(True)), key, "left").fillna(
        {"is_found": False}
    )
    return found.select(key, "is_found", *map(named, _values(table, key)))


def differences(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """The keys on which two tables disagree, with each side's values in the structs `left` and `right`.

    A struct is null where that side lacks the key. Null values equal each other.
    """
    record = _record(left, key)
    paired = left.select(key, record.alias("left")).join(
        right.select(key, record.alias("right")), key, "full"
    )
    return paired.filter(~F.col("left").eqNullSafe(F.col("right")))


def replay(table: DataFrame, added: DataFrame, log: DataFrame, key: str) -> DataFrame:
    """The table after the log's requests ran one by one; `added` is the log's `new_rows`.

    Keys are never reused, so a row's fate depends only on when it was added, its last edit and its
    last delete. Requests from before it was added do not reach it.
    """
    is_edit = F.col("op") == EDIT
    is_delete = F.col("op") == DELETE
    last_requests = (
        log.filter(is_edit | is_delete)
        .groupBy(key)
        .agg(
            F.max(
                F.when(
                    is_edit, F.struct("change_id", _record(table, key).alias("record"))
                )
            ).alias("_edit"),
            F.max(F.when(is_delete, F.col("change_id"))).alias("_deleted_at"),
        )
    )
    everyone = table.unionByName(
        added.withColumnRenamed("change_id", "_added_at"), allowMissingColumns=True
    )

    def reaches(change_id: Column) -> Column:
        return change_id.isNotNull() & (
            F.col("_added_at").isNull() | (change_id > F.col("_added_at"))
        )

    alive = everyone.join(last_requests, key, "left").filter(
        ~reaches(F.col("_deleted_at"))
    )
    return _unpack(
        alive,
        table,
        key,
        F.when(reaches(F.col("_edit.change_id")), F.col("_edit.record")),
    )


def history(table: DataFrame, log: DataFrame, key: str) -> DataFrame:
    """Every version that the table's rows go through under the log's edits, up to the first delete.

    Versions count from 1 in `version_no`. `from_change` started a version, `to_change` ended it, and
    `is_deleted` says that this was a delete.
    """
    requests = log.filter(F.col("op").isin(EDIT, DELETE) & F.col(key).isNotNull())
    requests = requests.select(
        *map(named, table.columns),
        "change_id",
        (F.col("op") == DELETE).alias("_is_delete"),
    )
    # A stored row has no `change_id`, which puts it before all requests for its key.
    change_id = F.col("change_id")
    is_delete = F.col("_is_delete").eqNullSafe(True)
    states = with_running(
        table.unionByName(requests.distinct(), allowMissingColumns=True),
        [key],
        change_id,
        hot_keys=busiest_keys(requests, [key]),
        _earlier=sum_before(F.lit(1)),
        _stored=sum_before(change_id.isNull().cast("int")),
        _deletes=sum_before(is_delete.cast("int")),
        _next=next_position(change_id),
        # This equals `_next` only if the following request is a delete.
        _next_delete=next_position(F.when(is_delete, change_id)),
    )
    is_known = change_id.isNull() | (F.col("_stored") > 0)
    return states.filter(is_known & ~is_delete & (F.col("_deletes") == 0)).select(
        key,
        (F.col("_earlier") + 1).alias("version_no"),
        *map(named, _values(table, key)),
        change_id.alias("from_change"),
        F.col("_next").alias("to_change"),
        F.coalesce(F.col("_next") == F.col("_next_delete"), F.lit(False)).alias(
            "is_deleted"
        ),
    )


def _values(table: DataFrame, key: str) -> list[str]:
    return [name for name in table.columns if name != key]


def _record(table: DataFrame, key: str) -> Column:
    """The table's other columns as a struct, which tells "all null" from "no match" after a join."""
    return F.struct(*map(named, _values(table, key)))


def _unpack(
    rows: DataFrame, table: DataFrame, key: str, replacement: Column
) -> DataFrame:
    """The table's columns, taken from the struct `replacement` where there is one."""
    record = F.coalesce(replacement, _record(table, key))
    return rows.select(
        *[
            named(name) if name == key else record[name].alias(name)
            for name in table.columns
        ]
    )
