from __future__ import annotations

import json
import re
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from sluiceway.cli import build_parser, main
from sluiceway.cli.commands import COMMANDS
from sluiceway.session import override_settings
from sluiceway.sources.topics import FolderTopic
from tests.helpers import assert_same_rows, list_part_files, to_tuples

# Synthetic test data; these are not real people.
PEOPLE_CSV = """Index,User_Id,First_Name,Last_Name,Sex,Email,Phone,Date_of_birth,Job_Title
2,0b,Jo,Doe,Male,jo@example.com,002,1960-01-02,"Buyer, retail"
1,0a,Al,Roe,Female,al@example.com,001,2000-06-07,Nurse
"""


@pytest.fixture
def command(spark):
    """Return a function that runs a CLI command in the test Spark session, passing keyword arguments as options."""

    def run_command(*args: str, **options) -> int:
        for name, value in options.items():
            args += ("--" + name.replace("_", "-"), str(value))
        with override_settings(spark, {"spark.sql.session.timeZone": "UTC"}):
            return main(args)

    return run_command


@pytest.fixture
def people_file(tmp_path):
    (tmp_path / "people.csv").write_text(PEOPLE_CSV)
    return tmp_path / "people.csv"


def test_every_command_has_help(capsys):
    parser = build_parser()
    for args in ([], *([name] for name in COMMANDS)):
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*args, "--help"])
        assert capsys.readouterr().out.startswith(" ".join(["usage: sluiceway", *args]))


def test_integer_option_rejects_non_numeric_value(command):
    with pytest.raises(SystemExit, match="2"):
        command("write-back-top-totals", table="figures", min_value="ten")


def test_people_etl_applies_as_of_date_and_age_bound(
    spark, command, people_file, namespace, tmp_path, capsys
):
    outputs = {
        "parquet_path": tmp_path / "parquet",
        "csv_path": tmp_path / "csv",
        "table": f"{namespace}.people",
    }
    assert (
        command(
            "people-etl", files=people_file, as_of="2020-01-02", age_bound=59, **outputs
        )
        == 0
    )
    stored_df = spark.table(outputs["table"]).select("idx", "phone", "job_title", "age")
    assert_same_rows(
        stored_df, [(1, "001", "NURSE", 19), (2, "002", "BUYER, RETAIL", 60)]
    )
    stdout = capsys.readouterr().out
    assert (stdout.count("BUYER"), stdout.count("NURSE")) == (2, 1)


def test_loads_append_and_can_be_partitioned(
    spark, command, people_file, namespace, tmp_path
):
    for _ in range(2):
        command(
            "load-with-ids",
            files=people_file,
            csv_path=tmp_path / "csv",
            dataset=namespace,
            table="loaded",
        )
    command(
        "partition-by-day",
        source=f"{namespace}.loaded",
        target=f"{namespace}.by_day",
        time_column="created_date",
    )
    assert_same_rows(
        spark.table(f"{namespace}.by_day").select("id", "First_Name"),
        [(1, "Jo"), (2, "Al")] * 2,
    )


def test_exit_code_reflects_data_test_results(
    command, people_file, namespace, tmp_path
):
    for exit_code in (0, 1):
        command(
            "load-people",
            files=people_file,
            database=namespace,
            table="people",
            rejects_path=tmp_path / "rejects",
        )
        assert (
            command(
                "build-people-models", source=f"{namespace}.people", namespace=namespace
            )
            == exit_code
        )
    (tmp_path / "tests.json").write_text(
        json.dumps({"calculate_age": {"age": [{"in_range": [20, 120]}]}})
    )
    assert (
        command(
            "check-models", namespace=namespace, declaration=tmp_path / "tests.json"
        )
        == 0
    )


def test_invalid_lines_are_quarantined_with_line_numbers(
    spark, command, people_file, tmp_path
):
    people_file.write_text(PEOPLE_CSV + "\n3,too short\n")
    command(
        "quarantine-people",
        files=people_file,
        accepted_path=tmp_path / "sound",
        quarantine_path=tmp_path / "bad",
    )
    assert to_tuples(spark.read.parquet(str(tmp_path / "bad")).drop("file_name")) == [
        (5, "cell_count", "3,too short")
    ]


def test_people_round_trip_through_topic(command, people_file, tmp_path):
    topic = f"{tmp_path}/log#people"
    command("publish-people", files=people_file, topic=topic)
    command(
        "consume-people",
        topic=topic,
        checkpoint=tmp_path / "checkpoint",
        csv_path=tmp_path / "all",
    )
    command(
        "export-first-messages", messages=topic, csv_path=tmp_path / "first", count=1
    )
    _, *lines = PEOPLE_CSV.splitlines()
    output_rows = [
        line.split(",", 2)
        for part in list_part_files(tmp_path / "all")
        for line in part.read_text().splitlines()
    ]
    assert {int(offset): person for _, offset, person in output_rows} == dict(
        enumerate(lines)
    )
    header = (
        "Index,User Id,First Name,Last Name,Sex,Email,Phone,Date of birth,Job Title"
    )
    assert [
        part.read_text().splitlines() for part in list_part_files(tmp_path / "first")
    ] == [[header, lines[0]]]


def test_preview_reports_omitted_message_count(command, standard_dir, tmp_path, capsys):
    topic = f"{tmp_path}/log#subjects"
    command(
        "publish-text",
        rows=f"{standard_dir}/schema_versions.parquet",
        column="subject_name",
        topic=topic,
    )
    command(
        "show-text",
        topic=topic,
        checkpoint=tmp_path / "checkpoint",
        preview=4,
        files_per_batch=1,
    )
    stdout = capsys.readouterr().out
    assert stdout.count("-value") == 4 and "left out 2 rows" in stdout


def test_show_text_prints_all_messages_without_truncation(spark, tmp_path):
    text = F.concat(F.col("id").cast("string"), F.lit("x" * 200))
    FolderTopic(f"{tmp_path}/log", "notes").send(spark.range(283), text)
    options = [
        "--topic",
        f"{tmp_path}/log#notes",
        "--checkpoint",
        f"{tmp_path}/checkpoint",
    ]
    args = [
        sys.executable,
        "-m",
        "sluiceway",
        "--master",
        "local[1]",
        "show-text",
        *options,
    ]
    result = subprocess.run(
        args,
        cwd=Path(__file__).parents[1],
        capture_output=True,
        text=True,
        check=True,
        timeout=300,
    )
    messages = [
        json.loads(line)["message"]
        for line in re.findall(r'\{"partition_no".*', result.stdout + result.stderr)
    ]
    assert sorted(messages) == sorted(f"{number}{'x' * 200}" for number in range(283))


def test_sql_files_are_run_as_data_tests(spark, command, namespace, tmp_path):
    spark.range(3).write.saveAsTable(f"{namespace}.numbers")
    for condition, exit_code in (("id < 0", 0), ("id > 0", 1), ("no_column > 0", 1)):
        (tmp_path / "test.sql").write_text(f"SELECT * FROM numbers WHERE {condition}")
        assert (
            command("check-sql", namespace=namespace, tests=tmp_path / "test.sql")
            == exit_code
        )


def test_builtin_query_prints_result(command, standard_dir, capsys):
    assert (
        command("query", name="people.people_age_histogram", data_dir=standard_dir) == 0
    )
    assert "people_count" in capsys.readouterr().out


def test_sql_parameters_are_bound_by_type(spark, command, tmp_path):
    query = "SELECT id, :note AS note FROM range(12) WHERE id >= :low"
    command(
        "--save",
        str(tmp_path),
        "sql",
        query=query,
        integers="low=11",
        texts="note=it's",
    )
    assert to_tuples(spark.read.parquet(str(tmp_path))) == [(11, "it's")]
