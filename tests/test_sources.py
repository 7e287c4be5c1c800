from __future__ import annotations

import csv
import os
import random
from collections import Counter
from datetime import date, datetime
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from sluiceway.session import override_settings, apply_default_settings
from sluiceway.sources import catalog, databases, partitions, storage, topics
from sluiceway.sources.csv_files import (
    CsvFiles,
    read_export,
    write_csv,
    restore_csv_files,
)
from sluiceway.sources.databases import (
    CatalogDatabase,
    JdbcDatabase,
    open_embedded_database,
)
from tests.helpers import (
    assert_same_rows,
    with_failing_task,
    list_part_files,
    make_df,
    to_tuples,
    utc,
)
from tests.odd_inputs import MAX, MIN, TEXTS


@pytest.fixture(scope="module")
def derby(spark, tmp_path_factory):
    return open_embedded_database(
        spark, str(tmp_path_factory.mktemp("derby")), rows_per_task=40
    )


@pytest.fixture(params=["jdbc", "catalog"])
def database(request, derby, namespace):
    return derby if request.param == "jdbc" else CatalogDatabase(namespace)


@pytest.fixture
def texts(spark):
    return make_df(spark, list(enumerate(TEXTS)), "id bigint, text string")


def test_written_csv_is_readable_by_stdlib_reader(texts, tmp_path):
    write_csv(texts.limit(3), str(tmp_path))
    assert write_csv(texts, str(tmp_path)) == len(TEXTS)
    rows = []
    for part_file in list_part_files(tmp_path):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            rows += [(row["id"], row["text"]) for row in csv.DictReader(csv_file)]
    assert_same_rows(
        rows, [(str(index), text or "") for index, text in enumerate(TEXTS)]
    )


@pytest.mark.parametrize(
    "schema", ["only string", "left string, middle string, right string"]
)
def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path, schema):
    rng, alphabet = random.Random(1), "a ,\"'\\#\t\r\n\x00\x1c\x85\u2028\ufeff🌿"
    values = ["".join(rng.choices(alphabet, k=rng.randrange(5))) for _ in range(5000)]
    rows = [tuple(rng.choice(values) for _ in schema.split(",")) for _ in values]
    write_csv(make_df(spark, rows, schema), str(tmp_path))
    assert_same_rows(read_export(spark, str(tmp_path), schema).fillna(""), rows)
    assert_same_rows(
        CsvFiles(str(tmp_path), multiline=True).by_name(spark).fillna(""), rows
    )


def test_reads_csv_from_stdlib_writer(spark, tmp_path):
    rows = [("007", 'say "hi", Jo'), (" padded ", "back\\slash\\")]
    with (tmp_path / "export.csv").open(
        "w", newline="", encoding="utf-8-sig"
    ) as csv_file:
        csv.writer(csv_file).writerows([("a.b", "User Id"), *rows])
    result_df = CsvFiles(str(tmp_path / "export.csv")).by_name(spark)
    assert (result_df.columns, to_tuples(result_df)) == (["a.b", "User Id"], rows)


def test_csv_type_mismatch_yields_null_and_keeps_row(spark, tmp_path):
    (tmp_path / "export.csv").write_text(
        "any,names\n007,2024-02-29\nseven,2023-02-29\n"
    )
    files = CsvFiles(str(tmp_path), types={"id": "int", "day": "date"})
    assert to_tuples(files.by_position(spark, ["id", "day"])) == [
        (7, date(2024, 2, 29)),
        (None, None),
    ]


def test_rejects_csv_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "one.csv").write_text("a,b\n1,2\n")
    (tmp_path / "two.csv").write_text("b,a\n2,1\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        CsvFiles(str(tmp_path)).by_name(spark).collect()


def test_restore_splits_large_csv_into_parts_with_headers(spark, tmp_path):
    lines = [
        ("lång.csv", 1, "cell"),
        *(("lång.csv", line_no, str(line_no)) for line_no in range(2, 35)),
    ]
    lines_df = make_df(
        spark, lines, "file_name string, line_no bigint, line_text string"
    )
    files = restore_csv_files(lines_df, str(tmp_path), part_lines=10)
    assert [
        part_file.read_text().split()[0] for part_file in list_part_files(tmp_path)
    ] == ["cell"] * 4
    assert to_tuples(files.headers(spark)) == [("lång.csv", "cell")]
    assert_same_rows(files.by_name(spark), [(text,) for *_, text in lines[1:]])


def test_csv_column_limit_is_configurable(spark, tmp_path):
    (tmp_path / "wide.csv").write_text("a\n1" + "," * 300_000 + "\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED_CSV"):
        CsvFiles(str(tmp_path)).by_position(spark, ["a"]).collect()
    assert to_tuples(
        CsvFiles(str(tmp_path), max_cells=400_000).by_position(spark, ["a"])
    ) == [("1",)]


def test_relative_path_resolves_consistently_for_tables_and_files(
    spark, namespace, tmp_path
):
    path = os.path.relpath(tmp_path / "numbers")
    df = spark.range(1)
    storage.write_parquet(df, path)
    catalog.register_external_table(spark, f"{namespace}.numbers", path, df.schema)
    assert to_tuples(spark.table(f"{namespace}.numbers")) == [(0,)]


def test_replacing_table_from_itself_uses_only_two_directories(
    spark, namespace, tmp_path
):
    table = f"{namespace}.numbers"
    catalog.replace_table(spark.range(3, numPartitions=1), table, {"step": 0})
    for _ in range(3):
        assert (
            catalog.replace_table(
                spark.table(table).withColumn("id", F.col("id") * 2), table
            )
            == 3
        )
    assert_same_rows(spark.table(table), [(0,), (8,), (16,)])
    assert len(list_part_files(tmp_path)) == 2
    assert catalog.read_table_state(spark, table) == {}


def test_failed_table_replacement_preserves_rows_and_state(spark, namespace):
    table = f"{namespace}.numbers"
    catalog.replace_table(spark.range(2), table, {"step": 1})
    with pytest.raises(Exception, match="planted fault"):
        catalog.replace_table(with_failing_task(spark.range(5)), table, {"step": 2})
    assert_same_rows(catalog.read_table(spark, table), [(0,), (1,)])
    assert catalog.read_table_state(spark, table) == {"step": 1}


def test_schema_change_preserves_managed_table_files(spark, namespace):
    table = f"{namespace}.numbers"
    catalog.append_to_table(spark.range(1), table)
    for column_name in ("first", "second"):
        catalog.replace_table(
            spark.table(table).withColumn(column_name, F.lit(column_name)), table
        )
    assert to_tuples(spark.table(table)) == [(0, "first", "second")]
    (retired_table,) = [
        entry.name for entry in spark.catalog.listTables(namespace, "numbers_retired*")
    ]
    assert to_tuples(spark.table(f"{namespace}.{retired_table}")) == [(0,)]


def test_time_range_read_prunes_day_partitions(spark, namespace, tmp_path):
    source = f"{namespace}.source"
    target = f"{namespace}.by_day"
    timestamps = [
        None,
        *map(
            utc,
            ["2025-04-19 23:00", "2025-04-20 11:00", "2025-04-20 12:00", "2025-04-21"],
        ),
    ]
    catalog.append_to_table(
        make_df(spark, [(timestamp,) for timestamp in timestamps], "at timestamp"),
        source,
    )
    assert partitions.copy_partitioned_by_day(spark, source, target, "at") == 4
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        partitions.copy_partitioned_by_day(spark, source, target, "at")
    for day in ("2025-04-19", "2025-04-21"):
        (part_file,) = list_part_files(tmp_path / "tables" / "by_day" / f"day={day}")
        part_file.write_text("damaged on purpose, so that reading it fails")
    result_df = partitions.read_time_range(
        spark, target, "at", "day", datetime(2025, 4, 20, 12), datetime(2025, 4, 21)
    )
    assert to_tuples(result_df) == [(timestamps[3],)]
    assert spark.table(source).count() == 5


def test_database_append_matches_columns_by_name_and_preserves_text(
    spark, database, texts
):
    assert database.append(texts, "texts") == len(TEXTS)
    database.append(texts.select("text", "id"), "texts")
    assert_same_rows(
        database.read(spark, "texts", key="id"), list(enumerate(TEXTS)) * 2
    )


def test_failed_database_append_adds_no_rows(spark, database):
    database.append(spark.range(1), "loads")
    with pytest.raises(Exception, match="planted fault"):
        database.append(
            spark.range(100).selectExpr(
                "if(id < 99, id, raise_error('planted fault')) AS id"
            ),
            "loads",
        )
    assert to_tuples(database.read(spark, "loads")) == [(0,)]


def test_database_changes_apply_to_existing_keys_only(spark, database):
    database.append(
        make_df(spark, [("a", 1), ("b", 2), ("c", 3)], "text string, id bigint"),
        "changed",
    )
    changes = [(1, None, False), (2, None, True), (9, "unknown", False)]
    database.change(
        make_df(spark, changes, "id bigint, text string, is_deleted boolean"),
        "changed",
        "id",
    )
    assert_same_rows(database.read(spark, "changed"), [(None, 1), ("c", 3)])


def test_jdbc_append_retries_staging_after_duplicate_write(spark, derby, monkeypatch):
    original_write = JdbcDatabase._write
    df = spark.range(5)
    write_counts = iter([2, 1])

    def write_with_task_retry(database, staged_df, *args):
        for _ in range(1 if staged_df.isEmpty() else next(write_counts)):
            original_write(database, staged_df, *args)

    monkeypatch.setattr(JdbcDatabase, "_write", write_with_task_retry)
    assert derby.append(df, "retried") == derby.read(spark, "retried").count() == 5
    assert not list(write_counts)


def test_jdbc_append_evaluates_input_once(spark, derby):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    assert (
        derby.append(spark.range(50).mapInArrow(count_rows, "id bigint"), "counted")
        == rows_read.value
        == 50
    )


def test_jdbc_read_planning_runs_one_query_regardless_of_table_size(
    spark, derby, monkeypatch
):
    run_query, query_calls = databases._integers, []
    monkeypatch.setattr(
        databases,
        "_integers",
        lambda *args: query_calls.append(args) or run_query(*args),
    )
    for added, total in ((100, 100), (1900, 2000)):
        derby.append(
            spark.range(total - added, total).selectExpr("id * id * id AS id"),
            "growing",
            key="id",
        )
        query_calls.clear()
        sizes = Counter(
            to_tuples(
                derby.read(spark, "growing", key="id").select(F.spark_partition_id())
            )
        ).values()
        assert (len(query_calls), sum(sizes), max(sizes)) == (1, total, 40)
    index_query = "(SELECT CONGLOMERATENAME FROM SYS.SYSCONGLOMERATES WHERE CONGLOMERATENAME LIKE 'growing%') named"
    assert to_tuples(spark.read.jdbc(derby.url, index_query)) == [("growing_by_id",)]


def test_jdbc_read_balances_partitions_for_skewed_keys(spark, derby):
    keys = [(key,) for key in (None, MIN, MAX, *range(200))]
    derby.append(make_df(spark, keys, "id bigint"), "uneven")
    result_df = derby.read(spark, "uneven", key="id")
    assert_same_rows(result_df, keys)
    assert (
        max(Counter(to_tuples(result_df.select(F.spark_partition_id()))).values()) <= 40
    )


def test_keyless_jdbc_read_uses_multiple_partitions(spark, derby, texts):
    derby.append(texts, "keyless")
    result_df = derby.read(spark, "keyless")
    assert_same_rows(result_df, texts)
    assert len(set(to_tuples(result_df.select(F.spark_partition_id())))) > 4


def test_keyless_jdbc_read_partitioning_is_configurable(spark, derby):
    rows = [(None,), *((str(number),) for number in range(-60, 60))]
    derby.append(make_df(spark, rows, "text string"), "divided")
    settings = {
        databases.READERS_SETTING: "12",
        databases.SPLIT_SETTING: 'INTEGER(CAST("text" AS VARCHAR(9)))',
    }
    with override_settings(spark, settings):
        result_df = databases.open_database(spark, derby.url).read(spark, "divided")
    assert_same_rows(result_df, rows)
    assert len(set(to_tuples(result_df.select(F.spark_partition_id())))) == 12


def test_topic_send_continues_offsets_and_is_idempotent(spark, tmp_path):
    topic = topics.FolderTopic(str(tmp_path), "numbers")
    value_col = F.col("id").cast("string")
    assert (
        topic.send(spark.range(50).repartition(5), value_col, "k", ["id"], "first")
        == 50
    )
    with pytest.raises(Exception, match="planted fault"):
        topic.send(
            with_failing_task(spark.range(50, 100)), value_col, "k", send_id="second"
        )
    assert (
        topic.send(
            spark.range(50, 100).repartition(5), value_col, "k", ["id"], "second"
        )
        == 50
    )
    assert topic.send(spark.range(50), value_col, "k", ["id"], "first") == 0
    received_df = topic.read(spark).orderBy("partition_no", "msg_offset")
    assert [int(row["msg_value"]) for row in received_df.collect()] == list(range(100))


def test_subscribe_raises_when_topic_directory_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        topics.FolderTopic(str(tmp_path / "mistyped")).subscribe(spark)


def test_materialize_writes_under_checkpoint_directory(spark):
    (file_path,) = storage.materialize(
        spark.range(1, numPartitions=1), "numbers"
    ).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file_path


def test_scratch_folder_requires_checkpoint_directory_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.create_scratch_folder(
            SimpleNamespace(sparkContext=spark_context, conf={}), "numbers"
        )


def test_default_settings_respect_explicit_values_and_revert_on_exit(spark):
    set_key = "spark.sql.files.maxPartitionBytes"
    unset_key = "spark.sql.files.openCostInBytes"
    with override_settings(spark, {set_key: "1m"}), apply_default_settings(
        spark, {set_key: "2m", unset_key: "3m"}
    ):
        assert (spark.conf.get(set_key), spark.conf.get(unset_key)) == ("1m", "3m")
    assert (spark.conf.get(set_key, None), spark.conf.get(unset_key, None)) == (
        None,
        None,
    )
