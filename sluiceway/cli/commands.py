"""CLI command registry. Most commands map directly to a library job; returning False exits with status 1."""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import date
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from sluiceway.cli.options import Job, parse_name_value
from sluiceway.functions.numbers import parse_integer_parameter
from sluiceway.operators import avro_schemas, changes, messages, offsets, profiling
from sluiceway.plans import (
    avro_tables,
    avro_users,
    business_figures,
    consumer_groups,
    csv_loads,
    host_feed,
    key_values,
    message_logs,
    models,
    people,
    people_files,
    people_streams,
    publishing,
    residents,
    series,
    text_loads,
    user_api,
    users,
    words,
)
from sluiceway.sources import catalog, partitions


def run_sql(
    spark: SparkSession,
    query: str,
    integers: Sequence[str] = (),
    texts: Sequence[str] = (),
) -> DataFrame:
    """Run parameterized SQL, binding `:name` parameters from NAME=VALUE pairs without string interpolation."""
    integer_params = {
        name: parse_integer_parameter(value)
        for name, value in map(parse_name_value, integers)
    }
    return spark.sql(
        query, args={**integer_params, **dict(map(parse_name_value, texts))}
    )


def run_query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a built-in query, such as `series.clean_series`, on a directory of the standard input tables."""
    module_name, _, query_name = name.partition(".")
    return getattr(import_module(f"sluiceway.queries.{module_name}"), query_name)(
        spark, data_dir
    )


def build_people_models(
    spark: SparkSession, source: str, namespace: str, as_of: date | None = None
) -> bool:
    """Create views over the loaded people table and run their data tests; fail if any test fails."""
    return models.report_test_results(
        models.build_people_models(spark, source, namespace, as_of)
    )


def build_unique_people(loaded: DataFrame, namespace: str) -> bool:
    """Materialize the people model deduplicated by user id and run its data tests; fail if any test fails."""
    return models.report_test_results(models.build_unique_people(loaded, namespace))


def build_id_models(
    spark: SparkSession, sources: Sequence[str], namespace: str, kept_id: int = 1
) -> bool:
    """Materialize the source tables' ids, create a view filtered to one id, and test both; fail if any test fails."""
    return models.report_test_results(
        models.build_id_models(spark, sources, namespace, kept_id)
    )


def check_models(spark: SparkSession, namespace: str, declaration: str) -> bool:
    """Run the data tests declared per model and column in a JSON file; fail if any test fails.

    For example: {"people": {"user_id": ["not_null", "unique"], "age": [{"in_range": [0, 120]}]}}
    """
    tests = json.loads(Path(declaration).read_text(encoding="utf-8"))
    return models.report_test_results(
        models.verdicts(spark, namespace, list(tests), tests)
    )


def check_sql(spark: SparkSession, namespace: str, tests: Sequence[str]) -> bool:
    """Run SQL data test files that select failing rows; fail if any query errors or returns rows."""
    queries = {path: Path(path).read_text(encoding="utf-8") for path in tests}
    return (
        models.run_sql_tests(spark, namespace, queries)
        .filter("status != 'pass'")
        .isEmpty()
    )


COMMANDS: dict[str, Job] = {
    # CSV files
    "people-etl": people_files.run_etl,
    "quarantine-people": people_files.quarantine_files,
    "load-people": people_files.load_as_text,
    "load-by-header": text_loads.load_by_header,
    "export-min-age": residents.export_min_age,
    "clean-series": series.clean_and_load,
    "load-with-ids": csv_loads.load_with_ids,
    "load-inferred": csv_loads.load_inferred,
    # Tables
    "create-dataset": catalog.create_namespace,
    "extract-table": models.extract_table,
    "partition-by-day": partitions.copy_partitioned_by_day,
    "partition-by-range": partitions.copy_partitioned_by_range,
    "read-time-range": partitions.read_time_range,
    "upsert-revisions": series.upsert_revisions,
    "quarantine-series": series.quarantine_rejects,
    "write-back-top-totals": business_figures.write_back_top_totals,
    "sql": run_sql,
    # Models and data tests
    "build-people-models": build_people_models,
    "build-unique-people": build_unique_people,
    "build-id-models": build_id_models,
    "check-models": check_models,
    "check-sql": check_sql,
    "profile-columns": profiling.profile_text,
    # Reports
    "query": run_query,
    "fill-template": residents.sentences,
    "job-titles": people.job_title_summary,
    "identity-groups": people.identity_groups,
    "top-words": words.top_overall,
    "top-words-per-corpus": words.top_by_corpus,
    "vocabulary-sizes": words.vocabulary_sizes,
    "top-totals": business_figures.top_totals,
    "yearly-totals": business_figures.yearly_totals,
    "cast-audit": business_figures.cast_audit,
    "period-changes": series.period_changes,
    "series-trends": series.fit_trends,
    "series-quantiles": series.quantiles_by_unit,
    # User table
    "list-users": users.list_users,
    "export-user-pages": users.export_pages,
    "look-up": changes.look_up,
    "insert-users": users.insert_users,
    "update-users": users.update_users,
    "delete-users": users.delete_users,
    "apply-requests": users.apply_requests,
    "push-requests": users.push_requests,
    "change-history": changes.build_version_history,
    "seed-followed-users": users.init_cdc_table,
    "follow-requests": users.follow_requests,
    "followed-users": users.followed_users,
    "export-api-users": user_api.export_users,
    "export-api-members": user_api.export_all_members,
    "upsert-api-users": user_api.upsert_users,
    "reconcile-api-users": user_api.reconcile,
    "api-failures": user_api.failures_by_day,
    # Publishing
    "publish-text": publishing.publish_text,
    "publish-json": publishing.publish_json,
    "publish-ordered": publishing.publish_ordered,
    "publish-people": people_streams.publish_files,
    "publish-men-over": people_streams.publish_men_over,
    "publish-avro-users": avro_users.publish_users,
    # Streams
    "show-text": message_logs.show_text,
    "consume-text": message_logs.consume_text,
    "consume-people": people_streams.consume_to_csv,
    "consume-key-values": key_values.copy_to_csv,
    "consume-avro-users": avro_users.consume_users,
    "consume-as-group": consumer_groups.consume_as_group,
    "land-avro": avro_tables.ingest_records,
    "read-landed-avro": avro_tables.read_records,
    "ingest-people-files": people_streams.ingest_arriving_files,
    "copy-messages": message_logs.copy_messages,
    "copy-distinct-messages": message_logs.copy_distinct_messages,
    "route-host-feed": host_feed.route_messages,
    "keep-hourly-load": host_feed.keep_hourly_load,
    "read-hourly-load": host_feed.read_hourly_load,
    "keep-latest-values": key_values.upsert_latest,
    "read-latest-values": key_values.read_latest,
    "keep-sessions": message_logs.keep_sessions,
    "read-sessions": message_logs.read_sessions,
    "count-ages": people_streams.count_ages,
    "count-failures": people_streams.count_failures_by_day,
    # Stored messages
    "export-first-messages": message_logs.export_first,
    "export-wide": message_logs.export_wide,
    "member-presence": message_logs.member_presence,
    "archive-by-day": message_logs.archive_by_day,
    "compact": message_logs.write_compacted,
    "audit-offsets": messages.audit_offsets,
    "group-lag": offsets.group_lag,
    "heavy-keys": messages.heavy_keys,
    "reconcile-people": people_streams.reconcile,
    "load-profiles": host_feed.load_profiles,
    "upgrade-avro": avro_users.upgrade_messages,
    "schema-usage": avro_users.schema_usage,
    "check-schemas": avro_schemas.check_compatibility,
    "schema-impact": avro_users.assess_schema_change_impact,
}
