"""Queries that load, clean and analyze the time series in `series_values`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.plans import csv_loads, series
from sluiceway.queries import sql_parts as sql
from sluiceway.queries.workspace import split_into_two_loads, read_input, open_workspace
from sluiceway.sources import partitions

_TEXT_COLUMNS = (
    "series_reference",
    "time_period",
    "data_value",
    "value_status",
    "units",
    "magnitude",
    "released_on",
)


def clean_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the series CSV, write the output, load it into a table and return that table."""
    with open_workspace(spark, data_dir) as workspace:
        csv_files = workspace.input_as_csv("series_values", line_pos="bigint")
        series.clean_and_load(
            spark, csv_files, workspace.path("cleaned"), workspace.namespace, "series"
        )
        return spark.table(workspace.table("series"))


CLEAN_SERIES_SQL = f"""
SELECT *
FROM (
    SELECT * REPLACE ({sql.number("data_value")} / 100 AS data_value)
    FROM (SELECT line_pos, {", ".join(f"{sql.null_if_missing(col_name)} AS {col_name}" for col_name in _TEXT_COLUMNS)} FROM series_values)
)
WHERE data_value IS NOT NULL AND series_reference IS NOT NULL AND time_period IS NOT NULL
"""

_MONTHLY_POINTS = f"""(
    SELECT series_reference, time_period, arg_max(data_value, line_pos) AS data_value
    FROM ({CLEAN_SERIES_SQL})
    WHERE regexp_full_match(time_period, '[0-9]{{4}}[.](0[1-9]|1[0-2])')
    GROUP BY ALL
)"""


def series_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows dropped during cleaning and return them with their rejection reasons."""
    with open_workspace(spark, data_dir) as workspace:
        series.quarantine_rejects(
            workspace.input("series_values"), workspace.path("quarantine")
        )
        return spark.read.parquet(workspace.path("quarantine")).select(
            "line_pos", "reason", *series.SERIES_PERIOD_KEYS, "data_value"
        )


SERIES_REJECTS_SQL = f"""
SELECT line_pos,
       CASE WHEN {sql.null_if_missing("data_value")} IS NULL THEN 'missing_value'
            WHEN {sql.number("data_value")} IS NULL THEN 'not_numeric'
            WHEN {sql.null_if_missing("series_reference")} IS NULL THEN 'missing_reference'
            WHEN {sql.null_if_missing("time_period")} IS NULL THEN 'missing_period' END AS reason,
       series_reference, time_period, data_value
FROM series_values
WHERE reason IS NOT NULL
"""


def series_upsert_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the cleaned rows in batches and return the table of latest revisions."""
    with open_workspace(spark, data_dir) as workspace:
        for batch_df in split_into_two_loads(
            workspace.input("series_values"), "line_pos"
        ):
            series.upsert_revisions(batch_df, workspace.table("latest"))
        return spark.table(workspace.table("latest"))


SERIES_UPSERT_REVISIONS_SQL = f"""
SELECT series_reference, time_period, arg_max(data_value, line_pos) AS data_value, max(line_pos) AS line_pos
FROM ({CLEAN_SERIES_SQL})
GROUP BY ALL
"""


def series_period_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute period-over-period changes for each series, using the latest value per period."""
    return series.period_changes(read_input(spark, data_dir, "series_values"))


SERIES_PERIOD_CHANGE_SQL = f"""
SELECT *, lag(time_period) OVER in_time AS previous_period, lag(data_value) OVER in_time AS previous_value,
       data_value / nullif(lag(data_value) OVER in_time, 0) AS growth_factor
FROM {_MONTHLY_POINTS}
WINDOW in_time AS (PARTITION BY series_reference ORDER BY time_period)
"""


def series_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each series and forecast its value one year ahead."""
    return series.fit_trends(read_input(spark, data_dir, "series_values"))


SERIES_TREND_FIT_SQL = f"""
SELECT series_reference, count(*) AS period_count, regr_slope(data_value, x) AS monthly_slope,
       regr_intercept(data_value, x) + regr_slope(data_value, x) * (max(x) + 12) AS forecast_value
FROM (SELECT *, 12 * CAST(time_period[:4] AS INT) + CAST(time_period[6:] AS INT) AS x FROM {_MONTHLY_POINTS})
GROUP BY series_reference
HAVING count(*) > 1
"""


def approx_series_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of the cleaned values per unit, to help set range check bounds."""
    return series.quantiles_by_unit(read_input(spark, data_dir, "series_values"))


def csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the series CSV with a schema inferred from all rows and return each text column's inferred type."""
    with open_workspace(spark, data_dir) as workspace:
        column_types_df = csv_loads.load_inferred(
            spark, workspace.input_as_csv("series_values"), workspace.table("series")
        )
        return column_types_df.filter(F.col("column_name") != "line_pos")


CSV_INFER_TYPES_SQL = " UNION ALL ".join(f"""
    SELECT '{col_name}' AS column_name,
           CASE count(cell) WHEN 0 THEN 'string' WHEN count({sql.integer("cell")}) THEN 'bigint'
                WHEN count({sql.number("cell")}) THEN 'double' WHEN count({sql.iso_date("cell")}) THEN 'date'
                ELSE 'string' END AS inferred_type,
           count(*) - count(cell) AS missing_cells
    FROM (SELECT {sql.null_if_missing(col_name)} AS cell FROM series_values)
    """ for col_name in _TEXT_COLUMNS)


def ingest_and_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the series CSV with row IDs and random creation timestamps, partition by day and return the table."""
    with open_workspace(spark, data_dir) as workspace:
        csv_files = workspace.input_as_csv(
            "series_values", order="line_pos", line_pos="bigint"
        )
        csv_loads.load_with_ids(
            spark,
            csv_files,
            workspace.path("with_ids"),
            workspace.namespace,
            "ingested",
        )
        partitions.copy_partitioned_by_day(
            spark,
            workspace.table("ingested"),
            workspace.table("by_day"),
            "created_date",
            "created_day",
        )
        partitioned_df = spark.table(workspace.table("by_day"))
        return partitioned_df.select(
            "id",
            "line_pos",
            *series.SERIES_PERIOD_KEYS,
            "data_value",
            "created_date",
            "created_day",
        )
