"""Landed responses of the user-list endpoint: `response_id`, `fetched_at`, `http_status`, `response_body`.

A response is usable if its status is 200 and its body is one valid JSON array.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluiceway.functions.dates import utc_day
from sluiceway.functions.json_values import (
    as_array,
    as_integer,
    as_object,
    as_string,
    as_text,
    is_object,
)
from sluiceway.operators import changes
from sluiceway.operators.columns import with_column_once
from sluiceway.operators.grouping import latest_per_key
from sluiceway.operators.json_records import MAX_COLUMNS, widen, with_document
from sluiceway.operators.placement import spread_if_small
from sluiceway.plans.users import rewrite
from sluiceway.sources import storage
from sluiceway.sources.csv_files import write_csv

log = logging.getLogger(__name__)

# The columns of the CSV that `export_users` writes.
CSV_SCHEMA = (
    "response_id bigint, item_no int, id bigint, full_name string, email string"
)

_OK = 200


def listed_users(responses: DataFrame) -> DataFrame:
    """One row per object in a usable response, with its place in the array from 1 as `item_no`.

    A member that is missing or of the wrong JSON type is null.
    """
    return _users_in(_parsed(responses.filter(F.col("http_status") == _OK)))


def outcomes(responses: DataFrame) -> DataFrame:
    """Each response without its body, and with the `reason` why it is not usable, null if it is."""
    return _parsed(responses).drop("body")


def failures_by_day(responses: DataFrame) -> DataFrame:
    """Per UTC day, how many fetches there were and how many timed out or had a bad status or body."""
    reason = F.col("reason")
    return (
        outcomes(responses)
        .groupBy(utc_day(F.col("fetched_at")).alias("fetch_day"))
        .agg(
            F.count("*").alias("fetch_count"),
            F.count_if(reason == "timeout").alias("timeouts"),
            F.count_if(reason == "bad_status").alias("bad_statuses"),
            F.count_if(reason.isin("not_json", "not_array")).alias("bad_bodies"),
        )
    )


def export_users(responses: DataFrame, csv_path: str, rejects_path: str) -> int:
    """Write the listed users as CSV and list the unusable responses; return the number of users."""
    with storage.cached(_parsed(responses)) as parsed:
        count = write_csv(_users_in(parsed).drop("fetched_at"), csv_path)
        unusable = storage.write_parquet(
            parsed.dropna(subset="reason").drop("body"), rejects_path
        )
    log.info(
        "wrote %d users to %s; %d unusable responses are listed in %s",
        count,
        csv_path,
        unusable,
        rejects_path,
    )
    return count


def export_all_members(
    responses: DataFrame, csv_path: str, max_columns: int = MAX_COLUMNS
) -> int:
    """Write the listed objects as CSV with a column per member name found; return their number."""
    item = F.col("item")
    place = ["response_id", "item_no"]
    objects = (
        _items(_parsed(responses))
        .filter(is_object(item))
        .select(*place, as_text(item).alias("text"))
    )
    with storage.cached(objects) as texts:
        return write_csv(widen(texts, F.col("text"), place, max_columns), csv_path)


def latest_users(responses: DataFrame) -> DataFrame:
    """Each user id as the endpoint last showed it."""
    identified = listed_users(responses).filter(F.col("id").isNotNull())
    latest = latest_per_key(
        identified, ["id"], ["fetched_at", "response_id", "item_no"]
    )
    return latest.select("id", "full_name", "email")


def upsert_users(responses: DataFrame, table: str) -> None:
    """Bring a user table up to the endpoint's latest state, adding new users and deleting nobody."""
    rewrite(
        responses.sparkSession,
        table,
        lambda users: changes.upsert_rows(users, latest_users(responses), "id"),
    )


def reconcile(users: DataFrame, responses: DataFrame) -> DataFrame:
    """The ids on which a user table and the endpoint disagree, with the `issue` and both sides' values."""
    stored, listed = F.col("left"), F.col("right")
    issue = (
        F.when(listed.isNull(), "only_table")
        .when(stored.isNull(), "only_api")
        .otherwise("differs")
    )
    return changes.differences(users, latest_users(responses), "id").select(
        "id",
        issue.alias("issue"),
        stored["full_name"].alias("stored_name"),
        stored["email"].alias("stored_email"),
        listed["full_name"].alias("api_name"),
        listed["email"].alias("api_email"),
    )


def _parsed(responses: DataFrame) -> DataFrame:
    """Each response with its parsed `body` if it is usable, and otherwise with the `reason`."""
    body, status = F.col("body"), F.col("http_status")
    reason = (
        F.when(status.isNull(), "timeout")
        .when(status != _OK, "bad_status")
        .when(body.isNull(), "not_json")
        .when(~body.startswith("["), "not_array")
    )
    spread = spread_if_small(responses, "response_id")
    return with_document(
        spread, "body", F.when(status == _OK, F.col("response_body"))
    ).select(
        "response_id",
        "fetched_at",
        status,
        reason.alias("reason"),
        F.when(reason.isNull(), body).alias("body"),
    )


def _items(parsed: DataFrame) -> DataFrame:
    items = parsed.select(
        "response_id",
        "fetched_at",
        F.posexplode(as_array(F.col("body"))).alias("item_no", "item"),
    )
    return items.withColumn("item_no", F.col("item_no") + 1)


def _users_in(parsed: DataFrame) -> DataFrame:
    item, user = F.col("item"), F.col("user")
    objects = _items(parsed).filter(is_object(item))
    return with_column_once(
        objects, "user", as_object(item, ["id", "name", "email"])
    ).select(
        "response_id",
        "fetched_at",
        "item_no",
        as_integer(user["id"]).alias("id"),
        as_string(user["name"]).alias("full_name"),
        as_string(user["email"]).alias("email"),
    )
