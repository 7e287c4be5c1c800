"""Tests for batch job reruns, side outputs and failure handling."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from sluiceway.plans import (
    business_figures,
    csv_loads,
    message_logs,
    models,
    people_files,
    residents,
    series,
    text_loads,
    user_api,
    users,
)
from sluiceway.queries.csv_files import (
    LOAD_PEOPLE_AS_TEXT_SQL,
    PEOPLE_CSV_QUARANTINE_SQL,
    PEOPLE_ETL_SQL,
    load_people_as_text,
)
from sluiceway.queries.people import MODEL_CALCULATE_AGE_SQL, model_calculate_age
from sluiceway.queries.series import SERIES_UPSERT_REVISIONS_SQL
from sluiceway.queries.users import (
    USERS_APPLY_CHANGES_SQL,
    USERS_LIST_SQL,
    USERS_PUSH_TO_DATABASE_SQL,
    users_list,
    users_push_to_database,
)
from sluiceway.queries.workspace import (
    AS_OF_DATE,
    JDBC_URL_SETTING,
    Workspace,
    split_into_two_loads,
)
from sluiceway.session import override_settings
from sluiceway.sources import catalog
from sluiceway.sources.csv_files import CsvFiles
from sluiceway.sources.databases import CatalogDatabase, open_embedded_database
from sluiceway.sources.topics import MESSAGE_SCHEMA
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    with_failing_task,
    list_part_files,
    make_df,
    run_sql,
    to_tuples,
    utc,
)

DATABASE_QUERIES = {
    load_people_as_text: LOAD_PEOPLE_AS_TEXT_SQL,
    model_calculate_age: MODEL_CALCULATE_AGE_SQL,
    users_list: USERS_LIST_SQL,
    users_push_to_database: USERS_PUSH_TO_DATABASE_SQL,
}


@pytest.fixture
def work(spark, odd_dir) -> Workspace:
    return Workspace(spark, odd_dir)


@pytest.fixture
def resident_files(tmp_path) -> CsvFiles:
    (tmp_path / "residents.csv").write_text(
        "name,age,city\nJo,20,Oslo\nAl,19,Rome\nMo,old,Lima\n"
    )
    return CsvFiles(str(tmp_path / "residents.csv"))


def test_people_etl_is_idempotent_and_writes_sorted_rows(spark, work, tmp_path):
    files = work.people_files()
    table = work.table("people")
    for _ in range(2):
        people_files.run_etl(
            spark, files, str(tmp_path), work.path("csv"), table, AS_OF_DATE
        )
    assert_matches_sql(spark.table(table), work.data_dir, PEOPLE_ETL_SQL)
    indexes = [
        row[0]
        for part in sorted(list_part_files(tmp_path))
        for row in to_tuples(spark.read.parquet(str(part)))
    ]
    assert indexes == sorted(indexes, key=lambda index: (index is not None, index))
    assert len(indexes) == spark.table(table).count()


def test_every_line_is_either_accepted_or_quarantined(work):
    report = people_files.quarantine_lines(
        work.input("people_csv"), work.path("accepted"), work.path("quarantine")
    )
    assert report.rejected == len(run_sql(work.data_dir, PEOPLE_CSV_QUARANTINE_SQL))
    assert report.loaded + report.rejected == len(
        run_sql(work.data_dir, PEOPLE_ETL_SQL)
    )


def test_text_load_rejects_files_that_fail_validation(spark, work):
    database = CatalogDatabase(work.namespace)
    report = people_files.load_as_text(
        spark, work.people_files(), database, "people", work.path("rejects")
    )
    validation_results = to_tuples(
        people_files.validate_files(work.input("people_csv"))
    )
    rejected_df = spark.read.parquet(work.path("rejects")).select("file_name", "reason")
    assert_same_rows(
        rejected_df,
        [(name, reason) for name, _, reason in validation_results if reason],
    )
    assert report.loaded == sum(
        line_count for _, line_count, reason in validation_results if not reason
    )


@pytest.mark.parametrize("query", DATABASE_QUERIES)
def test_queries_use_configured_jdbc_url(spark, odd_dir, tmp_path, query):
    url = open_embedded_database(spark, str(tmp_path)).url
    with override_settings(spark, {JDBC_URL_SETTING: url}):
        assert_matches_sql(query(spark, odd_dir), odd_dir, DATABASE_QUERIES[query])
    assert spark.read.jdbc(url, "SYS.SYSTABLES").filter("TABLETYPE = 'T'").count() == 1


@pytest.mark.parametrize("query", [model_calculate_age, users_push_to_database])
def test_cluster_without_jdbc_url_warns_and_falls_back_to_catalog(
    spark, odd_dir, monkeypatch, caplog, query
):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    assert_matches_sql(query(spark, odd_dir), odd_dir, DATABASE_QUERIES[query])
    assert f"{JDBC_URL_SETTING} is not set" in caplog.text


def test_loads_infer_types_only_when_enabled(spark, namespace, tmp_path):
    (tmp_path / "in.csv").write_text(
        "Data_value,Magnitude,Day,Note\n1.5,3,2024-02-29,007x\n2,NA,,1\n"
    )
    files = CsvFiles(str(tmp_path / "in.csv"))
    export_path = str(tmp_path / "export")
    for detect, expected_types in (
        (False, ["string"] * 3),
        (True, ["bigint", "date", "string"]),
    ):
        csv_loads.load_with_ids(
            spark, files, export_path, namespace, f"ids_{detect}", detect_types=detect
        )
        series.clean_and_load(
            spark,
            files,
            export_path,
            namespace,
            f"clean_{detect}",
            required=[],
            detect_types=detect,
        )
        for table in (f"ids_{detect}", f"clean_{detect}"):
            stored_df = spark.table(f"{namespace}.{table}").select(
                "magnitude", "day", "note"
            )
            assert [dtype for _, dtype in stored_df.dtypes] == expected_types
    assert_same_rows(stored_df, [(3, date(2024, 2, 29), "007x"), (None, None, "1")])


def test_files_with_same_column_names_share_a_table_across_loads(
    spark, namespace, tmp_path
):
    contents = {
        "1": "\ufeffName, Age\nJo,007\n",
        "2": "age,NAME\n,Al,extra\n",
        "3": "city\nOslo\n",
        "4": "a,,b\n1\n",
    }
    for name, content in contents.items():
        (tmp_path / f"{name}.csv").write_text(content, encoding="utf-8")
    files = CsvFiles(f"{tmp_path}/*.csv")
    database = CatalogDatabase(namespace)
    rejects_path = str(tmp_path / "rejects")
    for _ in range(2):
        loaded_tables = text_loads.load_by_header(
            spark, files, database, "raw", rejects_path
        )
    people, cities = sorted(loaded_tables, key=lambda table: table.headers)
    assert (people.headers, people.rows, cities.headers, cities.rows) == (
        ["age", "name"],
        2,
        ["city"],
        1,
    )
    assert_same_rows(
        database.read(spark, people.name), [("007", "Jo"), (None, "Al")] * 2
    )
    assert to_tuples(spark.read.parquet(rejects_path).drop("file_name")) == [
        ("empty_column", "a,,b")
    ]


def test_sql_data_test_cannot_modify_data_or_abort_other_tests(spark, namespace):
    catalog.replace_table(spark.range(5), f"{namespace}.numbers")
    tests = {
        "drops": "DROP TABLE numbers",
        "divides": "SELECT * FROM numbers WHERE 1 / id > 0",
        "fails": "WITH big AS (SELECT * FROM numbers WHERE id > 2) SELECT id, id FROM big -- too big",
        "passes": "SELECT * FROM numbers WHERE '{braces}' = '';\n",
    }
    results = {
        name: rest
        for name, *rest in to_tuples(models.run_sql_tests(spark, namespace, tests))
    }
    assert (results["fails"], results["passes"]) == (
        ["fail", 2, None],
        ["pass", 0, None],
    )
    assert (
        results["drops"][:2] == ["error", None]
        and "DIVIDE_BY_ZERO" in results["divides"][2]
    )
    assert spark.catalog.currentDatabase() == "default"


def test_export_is_overwritten_only_when_rows_match(spark, resident_files, tmp_path):
    output_path = tmp_path / "export"
    rejects_path = str(tmp_path / "rejects")
    assert (
        residents.export_min_age(
            spark, resident_files, str(output_path), 20, rejects_path
        )
        == 1
    )
    assert (
        residents.export_min_age(
            spark, resident_files, str(output_path), 21, rejects_path
        )
        == 0
    )
    assert [part.read_text() for part in list_part_files(output_path)] == [
        "name,age,city\nJo,20,Oslo\n"
    ]


def test_strict_export_fails_before_writing_on_invalid_or_missing_input(
    spark, resident_files, tmp_path
):
    with pytest.raises(ValueError, match="'old' is not an integer"):
        residents.export_min_age(spark, resident_files, str(tmp_path / "export"))
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        residents.export_min_age(
            spark, CsvFiles(str(tmp_path / "absent.csv")), str(tmp_path / "export")
        )
    assert not (tmp_path / "export").exists()


def test_revision_upsert_is_order_independent_idempotent_and_safe_on_failure(
    spark, work
):
    table = work.table("latest")
    early_df, late_df = split_into_two_loads(work.input("series_values"), "line_pos")
    for batch_df in (late_df, early_df, late_df):
        series.upsert_revisions(batch_df, table)
    with pytest.raises(Exception, match="planted fault"):
        series.upsert_revisions(
            early_df.withColumn(
                "line_pos", F.raise_error("planted fault").cast("bigint")
            ),
            table,
        )
    assert_matches_sql(
        catalog.read_table(spark, table), work.data_dir, SERIES_UPSERT_REVISIONS_SQL
    )


def test_incremental_changes_are_applied_once_without_reusing_ids(spark, work):
    table = work.input_as_copy("app_users")
    requests_df = work.input("user_changes")
    users.apply_requests(requests_df.filter("change_id < 150"), table)
    users.update_users(requests_df.limit(0), table)
    with pytest.raises(Exception, match="planted fault"):
        users.rewrite_table(spark, table, with_failing_task)
    for _ in range(2):
        users.apply_requests(requests_df, table)
    assert_matches_sql(spark.table(table), work.data_dir, USERS_APPLY_CHANGES_SQL)


def test_highest_user_id_is_not_reused_after_delete(spark, namespace):
    table = f"{namespace}.users"
    catalog.replace_table(
        make_df(spark, [(7, "Jo", None)], "id bigint, full_name string, email string"),
        table,
    )
    change_log = [
        (1, "add", None, "Al", None),
        (2, "delete", 8, None, None),
        (3, "add", None, "Mo", None),
    ]
    for request_count in (2, 3):
        users.apply_requests(
            make_df(spark, change_log[:request_count], users.REQUEST_SCHEMA), table
        )
    assert_same_rows(spark.table(table), [(7, "Jo", None), (9, "Mo", None)])


def test_write_back_preserves_table_on_invalid_parameter_or_overflow(spark, namespace):
    table = f"{namespace}.figures"
    rows = [("Sales", "S1", 2020, str(2**62))] * 2
    schema = "variable_name string, variable_code string, survey_year bigint, value_text string"
    catalog.replace_table(make_df(spark, rows, schema), table)
    with pytest.raises(ValueError, match="not a 64-bit integer"):
        business_figures.write_back_top_totals(spark, table, "0 OR true")
    with pytest.raises(Exception, match="beyond 64 bits"):
        business_figures.write_back_top_totals(spark, table, "0")
    assert to_tuples(catalog.read_table(spark, table)) == rows


def test_unusable_responses_are_listed_with_their_reason(spark, work):
    user_api.export_users(
        work.input("api_responses"), work.path("users"), work.path("unusable")
    )
    reasons = dict(
        to_tuples(
            spark.read.parquet(work.path("unusable")).select("response_id", "reason")
        )
    )
    expected = {
        0: None,
        1: None,
        5: "not_json",
        6: "not_array",
        100: "bad_status",
        101: "timeout",
    }
    assert {
        response_id: reasons.get(response_id) for response_id in expected
    } == expected


def test_archive_accepts_very_old_dates(spark, namespace):
    min_date_df = make_df(
        spark, [("t", 0, 0, None, None, utc("0001-01-01"))], MESSAGE_SCHEMA
    )
    assert [
        message_logs.archive_by_day(min_date_df, f"{namespace}.archive")
        for _ in range(2)
    ] == [1, 0]


def test_archive_deduplicates_messages_and_preserves_other_partitions(
    spark, namespace, tmp_path
):
    table = f"{namespace}.archive"
    first, second, late = (
        ("t", 0, offset, None, None, utc(f"2025-04-1{offset % 2}"))
        for offset in range(3)
    )
    assert (
        message_logs.archive_by_day(
            make_df(spark, [first, first, second], MESSAGE_SCHEMA), table
        )
        == 2
    )
    files_before = list_part_files(tmp_path)
    for expected_count in (1, 0):
        assert (
            message_logs.archive_by_day(
                make_df(spark, [first, second, late], MESSAGE_SCHEMA), table
            )
            == expected_count
        )
    assert [part.parent.name for part in list_part_files(tmp_path) ^ files_before] == [
        "sent_day=2025-04-10"
    ]
    assert_same_rows(
        catalog.read_table(spark, table).drop("sent_day"), [first, second, late]
    )
