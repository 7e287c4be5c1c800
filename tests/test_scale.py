"""Scalability tests: balanced tasks under data skew, efficient scans and correctness under task retries."""

from __future__ import annotations

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluiceway.operators.grouping import with_group_totals
from sluiceway.operators.ordering import with_row_number, sort_with_salt
from sluiceway.operators.placement import broadcast_if_small
from sluiceway.operators.running import sum_before, with_running
from sluiceway.queries import people, topics, warehouse
from sluiceway.session import override_settings
from sluiceway.sources.databases import open_embedded_database
from sluiceway.sources.partitions import save_partitioned
from sluiceway.sources.topics import FolderTopic
from sluiceway.streaming.state import deduplicate_by_key
from tests.helpers import assert_same_rows, list_part_files, to_tuples

ROWS = 60_000


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return a skewed DataFrame in which half of the rows have key 0."""
    return spark.range(ROWS).withColumn("key", F.col("id") % 2 * F.col("id"))


@pytest.fixture
def plan_of(spark, standard_dir, capsys):
    def explain(query) -> str:
        query(spark, standard_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def with_first_attempt_failure(df: DataFrame) -> DataFrame:
    """Return the same rows, but make each task fail its first attempt after emitting its output."""

    def emit_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("planted fault")

    return df.mapInArrow(emit_then_fail_once, df.schema)


@pytest.mark.parametrize(
    "operator",
    [
        pytest.param(
            lambda df: with_running(df, ["key"], F.col("id"), out=sum_before(F.lit(1))),
            id="running",
        ),
        pytest.param(
            lambda df: with_group_totals(df, ["key"], "id", out=(F.min, F.col("id"))),
            id="group totals",
        ),
        pytest.param(
            lambda df: with_row_number(df, F.col("id"), "out"), id="numbering"
        ),
        pytest.param(
            lambda df: sort_with_salt(df, "key").withColumn("out", F.col("key")),
            id="sorting",
        ),
    ],
)
def test_hot_key_is_distributed_across_tasks(spark, skewed, operator):
    with override_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        partition_ids = (
            operator(skewed)
            .select("out", F.spark_partition_id().alias("task"))
            .toArrow()["task"]
        )
    assert len(partition_ids) == ROWS
    assert max(partition_ids.value_counts().field("counts").to_pylist()) < ROWS / 4


def test_hot_partition_is_written_by_multiple_tasks(spark, namespace, tmp_path):
    df = spark.range(ROWS).selectExpr(
        "sha2(string(id), 512) AS text", "int(sign(id)) AS day"
    )
    save_partitioned(df, f"{namespace}.days", "day")
    assert len(list_part_files(tmp_path / "tables" / "days" / "day=1")) >= 4


def test_most_duplicates_are_dropped_before_state_store(spark, run, tmp_path):
    topic = FolderTopic(str(tmp_path / "log"), "copies")
    topic.send(spark.range(ROWS), F.lit("the same"))
    writer = deduplicate_by_key(
        topic.subscribe(spark), ["msg_value"]
    ).writeStream.trigger(availableNow=True)
    query = writer.start(format="noop", checkpointLocation=run.checkpoint)
    query.awaitTermination()
    (state_operator,) = query.lastProgress.stateOperators
    assert state_operator.numRowsUpdated == 1
    assert state_operator.customMetrics["numDroppedDuplicateRows"] < ROWS / 100


def test_lookup_is_broadcast_only_below_size_threshold(
    spark, skewed, capsys, monkeypatch
):
    monkeypatch.setattr("sluiceway.operators.placement.BROADCAST_BYTES", 1000)
    with override_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for num_rows, is_broadcast in ((10, True), (1000, False)):
            skewed.join(broadcast_if_small(spark.range(num_rows)), "id").explain()
            assert ("Broadcast" in capsys.readouterr().out) == is_broadcast


def test_reports_use_column_pruning_and_predicate_pushdown(plan_of):
    assert "ReadSchema: struct<date_of_birth:string>" in plan_of(
        people.people_age_histogram
    )
    assert "EqualTo(sex,Male)" in plan_of(people.people_men_over_30)
    assert "msg_value" not in plan_of(topics.topic_offset_audit)


def test_top_n_queries_apply_limit_before_shuffle(plan_of):
    assert "TakeOrderedAndProject" in plan_of(warehouse.top_words)
    assert "row_number(), 20, Partial" in plan_of(warehouse.top_words_per_corpus)
    assert "10, Partial" in plan_of(topics.stream_take_n)


def test_payload_is_parsed_once_without_python_udfs(plan_of):
    for query in (
        topics.check_field_present,
        topics.people_topic_reconcile,
        topics.json_discover_columns,
    ):
        plan = plan_of(query)
        assert plan.count("from_json(") == 1
        assert "Python" not in plan


def test_task_retries_do_not_duplicate_or_reorder_messages(spark, tmp_path):
    topic = FolderTopic(str(tmp_path), "numbers")
    df = with_first_attempt_failure(spark.range(100, numPartitions=2))
    assert topic.send(df, F.col("id").cast("string"), "ordered", ["id"]) == 100
    assert topic.send(df, F.col("id").cast("string"), "unordered") == 100
    received = [
        int(value)
        for (value,) in to_tuples(
            topic.read(spark).orderBy("msg_offset").select("msg_value")
        )
    ]
    assert received[:100] == sorted(received[100:]) == list(range(100))


def test_task_retries_do_not_duplicate_database_rows(spark, tmp_path):
    database = open_embedded_database(spark, str(tmp_path))
    database.append(
        with_row_number(
            with_first_attempt_failure(spark.range(0, 300, 3, 2)), F.col("id"), "place"
        ),
        "numbers",
    )
    database.append(
        with_first_attempt_failure(
            spark.range(1, numPartitions=1).selectExpr("-1L AS place", "id")
        ),
        "numbers",
    )
    assert_same_rows(
        database.read(spark, "numbers"), [(-1, 0), *enumerate(range(0, 300, 3), 1)]
    )
