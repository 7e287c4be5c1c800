"""Queries over the application's user table, change request log and user list API."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sluiceway.operators import changes
from sluiceway.plans import models, user_api, users
from sluiceway.queries import sql_parts as sql
from sluiceway.queries.workspace import input_path, read_input, open_workspace
from sluiceway.sources import catalog
from sluiceway.sources.csv_files import CsvFiles, read_export

_INSERTED_USERS = """(
    SELECT (SELECT coalesce(max(id), 0) FROM app_users) + row_number() OVER (ORDER BY change_id) AS id,
           full_name, email, change_id
    FROM (SELECT DISTINCT change_id, full_name, email FROM user_changes WHERE op = 'add')
)"""

_API_USERS = f"""(
    SELECT response_id, fetched_at, CAST(item_no AS INT) AS item_no, {sql.json_field_integer("item", "id")} AS id,
           {sql.json_field_string("item", "name")} AS full_name, {sql.json_field_string("item", "email")} AS email
    FROM (
        SELECT response_id, fetched_at, generate_subscripts(items, 1) AS item_no, unnest(items) AS item
        FROM (
            SELECT *, json_extract({sql.valid_json_or_null("response_body", "ARRAY")}, '$[*]') AS items
            FROM api_responses
            WHERE http_status = 200
        )
    )
    WHERE json_type(item) = 'OBJECT'
)"""

_LATEST_API_USERS = f"""(
    SELECT id, full_name, email
    FROM {_API_USERS}
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, response_id DESC, item_no DESC) = 1
)"""


def _run_job_on_users_copy(
    job: Callable[[DataFrame, str], object],
    spark: SparkSession,
    data_dir: str,
    source: str,
) -> DataFrame:
    """Run `job` with the input `source` against a copy of the user table and return the updated copy."""
    with open_workspace(spark, data_dir) as workspace:
        table = workspace.input_as_copy("app_users")
        job(workspace.input(source), table)
        return catalog.read_table(spark, table)


def users_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all users from a database table, numbered in descending id order."""
    with open_workspace(spark, data_dir) as workspace:
        return users.list_users(spark, *workspace.input_in_database("app_users", "id"))


USERS_LIST_SQL = "SELECT row_number() OVER (ORDER BY id DESC) AS list_no, * FROM app_users ORDER BY list_no"


def users_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export users as JSON arrays in descending id order, in pages of 1,000 ids."""
    return users.export_pages(read_input(spark, data_dir, "app_users"))


def users_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct id in the change requests with its matching user, if any."""
    return changes.look_up(
        read_input(spark, data_dir, "app_users"),
        read_input(spark, data_dir, "user_changes"),
        "id",
    )


USERS_LOOKUP_SQL = """
SELECT wanted.id, app_users.id IS NOT NULL AS is_found, full_name, email
FROM (SELECT DISTINCT id FROM user_changes WHERE id IS NOT NULL) AS wanted
LEFT JOIN app_users ON app_users.id = wanted.id
"""


def users_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user table after applying all inserts, with new ids continuing from the current maximum."""
    return _run_job_on_users_copy(users.insert_users, spark, data_dir, "user_changes")


USERS_INSERT_SQL = f"SELECT * FROM app_users UNION ALL SELECT id, full_name, email FROM {_INSERTED_USERS}"


def users_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user table after applying the latest update for each user."""
    return _run_job_on_users_copy(users.update_users, spark, data_dir, "user_changes")


_UPDATED_USERS = """(
    SELECT id, full_name, email, change_id AS last_change
    FROM (SELECT * FROM app_users UNION ALL BY NAME SELECT * FROM user_changes WHERE op = 'edit')
    WHERE id IN (SELECT id FROM app_users)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY change_id DESC NULLS LAST) = 1
)"""

USERS_UPDATE_SQL = f"SELECT id, full_name, email FROM {_UPDATED_USERS}"


def users_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user table after applying all deletes."""
    return _run_job_on_users_copy(users.delete_users, spark, data_dir, "user_changes")


USERS_DELETE_SQL = "SELECT * FROM app_users ANTI JOIN (SELECT id FROM user_changes WHERE op = 'delete') USING (id)"


def users_push_to_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all updates and deletes to the database's user table in bulk and read it back."""
    with open_workspace(spark, data_dir) as workspace:
        database, table = workspace.input_in_database("app_users", "id")
        users.push_requests(workspace.input("user_changes"), database, table)
        return database.read(spark, table, key="id")


USERS_PUSH_TO_DATABASE_SQL = (
    f"{USERS_UPDATE_SQL} WHERE id IN (SELECT id FROM ({USERS_DELETE_SQL}))"
)


def users_apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user table after applying all inserts, updates and deletes as if replayed in log order."""
    return _run_job_on_users_copy(users.apply_requests, spark, data_dir, "user_changes")


USERS_APPLY_CHANGES_SQL = f"""
WITH everyone AS (SELECT * FROM app_users UNION ALL BY NAME SELECT * FROM {_INSERTED_USERS}),
states AS (
    SELECT * FROM everyone
    UNION ALL BY NAME
    SELECT r.* FROM user_changes AS r JOIN everyone AS u ON r.id = u.id
    WHERE r.op IN ('edit', 'delete') AND (u.change_id IS NULL OR r.change_id > u.change_id)
)
SELECT id, full_name, email
FROM states
QUALIFY row_number() OVER (PARTITION BY id ORDER BY change_id DESC NULLS LAST) = 1
    AND count(*) FILTER (op = 'delete') OVER (PARTITION BY id) = 0
"""


def users_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of existing users, with the change ids that open and close each version."""
    return changes.build_version_history(
        read_input(spark, data_dir, "app_users"),
        read_input(spark, data_dir, "user_changes"),
        "id",
    )


USERS_CHANGE_HISTORY_SQL = """
WITH steps AS (
    SELECT * FROM app_users
    UNION ALL BY NAME
    SELECT DISTINCT * FROM user_changes WHERE op IN ('edit', 'delete') AND id IN (SELECT id FROM app_users)
)
SELECT id, row_number() OVER in_order AS version_no, full_name, email, change_id AS from_change,
       lead(change_id) OVER in_order AS to_change, coalesce(lead(op) OVER in_order = 'delete', false) AS is_deleted
FROM steps
WINDOW in_order AS (PARTITION BY id ORDER BY change_id NULLS FIRST)
QUALIFY count(*) FILTER (op = 'delete') OVER in_order = 0
"""


def stream_user_changes_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user table after merging a CDC stream of updates and deletes."""
    with open_workspace(spark, data_dir) as workspace:
        users.init_cdc_table(workspace.input("app_users"), workspace.path("users"))
        users.follow_requests(
            workspace.run, input_path(data_dir, "user_changes"), workspace.path("users")
        )
        return users.followed_users(spark, workspace.path("users"))


STREAM_USER_CHANGES_MERGE_SQL = (
    f"SELECT * FROM {_UPDATED_USERS} WHERE id IN (SELECT id FROM ({USERS_DELETE_SQL}))"
)


def model_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize all user and request ids as a model, create a view filtered to id 1, and test both."""
    with open_workspace(spark, data_dir) as workspace:
        sources = [
            workspace.input_as_table("app_users"),
            workspace.input_as_table("user_changes"),
        ]
        test_results_df = models.build_id_models(spark, sources, workspace.namespace)
        return test_results_df.select(
            "model_name", "test_name", "model_rows", "failures"
        )


MODEL_CHAIN_SQL = """
WITH first_model AS (SELECT id FROM app_users UNION ALL SELECT id FROM user_changes),
second_model AS (SELECT * FROM first_model WHERE id = 1)
""" + " UNION ALL ".join(
    f"""
    SELECT '{model}' AS model_name, 'not_null' AS test_name, count(*) AS model_rows, count(*) - count(id) AS failures
    FROM {model}
    UNION ALL
    SELECT '{model}', 'unique', count(*),
           (SELECT count(*) FROM (SELECT id FROM {model} GROUP BY id HAVING count(id) > 1))
    FROM {model}
    """ for model in ("first_model", "second_model")
)


def api_payload_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the users from all valid API responses to CSV and read the export back."""
    with open_workspace(spark, data_dir) as workspace:
        user_api.export_users(
            workspace.input("api_responses"),
            workspace.path("users"),
            workspace.path("unusable"),
        )
        return read_export(spark, workspace.path("users"), user_api.CSV_SCHEMA)


API_PAYLOAD_TO_CSV_SQL = f"""
SELECT response_id, item_no, id, nullif(full_name, '') AS full_name, nullif(email, '') AS email FROM {_API_USERS}
"""


def api_payload_to_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the objects from all valid API responses to CSV with one column per JSON key, and read it back."""
    with open_workspace(spark, data_dir) as workspace:
        user_api.export_all_members(
            workspace.input("api_responses"), workspace.path("wide")
        )
        column_types = {"response_id": "bigint", "item_no": "int"}
        return CsvFiles(
            workspace.path("wide"), multiline=True, types=column_types
        ).by_name(spark)


def api_failures_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed user list API calls by day and failure type."""
    return user_api.failures_by_day(read_input(spark, data_dir, "api_responses"))


API_FAILURES_BY_DAY_SQL = f"""
SELECT CAST({sql.utc("fetched_at")} AS DATE) AS fetch_day, count(*) AS fetch_count,
       count(*) - count(http_status) AS timeouts, count(*) FILTER (http_status <> 200) AS bad_statuses,
       count(*) FILTER (http_status = 200 AND {sql.valid_json_or_null("response_body", "ARRAY")} IS NULL) AS bad_bodies
FROM api_responses
GROUP BY ALL
"""


def users_upsert_from_api(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user table after upserting the latest API record for each user."""
    return _run_job_on_users_copy(
        user_api.upsert_users, spark, data_dir, "api_responses"
    )


USERS_UPSERT_FROM_API_SQL = f"""
WITH listed AS {_LATEST_API_USERS}
SELECT * FROM listed UNION ALL SELECT * FROM app_users ANTI JOIN listed USING (id)
"""


def users_api_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the user table against the API responses and return the mismatches."""
    return user_api.reconcile(
        read_input(spark, data_dir, "app_users"),
        read_input(spark, data_dir, "api_responses"),
    )


USERS_API_RECONCILE_SQL = f"""
SELECT coalesce(t.id, a.id) AS id,
       CASE WHEN a.id IS NULL THEN 'only_table' WHEN t.id IS NULL THEN 'only_api'
            WHEN t.full_name IS DISTINCT FROM a.full_name OR t.email IS DISTINCT FROM a.email THEN 'differs'
       END AS issue,
       t.full_name AS stored_name, t.email AS stored_email, a.full_name AS api_name, a.email AS api_email
FROM app_users AS t FULL JOIN {_LATEST_API_USERS} AS a ON t.id = a.id
WHERE issue IS NOT NULL
"""
