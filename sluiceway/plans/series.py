"""Clean and analyse statistical time series.

Each row holds `series_reference`, `time_period` and `data_value` as strings. `line_pos` gives the
file order; later lines are revisions of earlier ones.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluiceway.functions.numbers import to_number
from sluiceway.functions.text import MISSING_MARKERS, quoted_col, null_if_missing
from sluiceway.operators.columns import with_column_no_pushdown, with_normalized_names
from sluiceway.operators.grouping import latest_per_key
from sluiceway.operators.placement import limit_partitions
from sluiceway.operators.profiling import with_inferred_types
from sluiceway.plans.csv_loads import export_and_load
from sluiceway.sources import catalog, storage
from sluiceway.sources.csv_files import CsvFiles

log = logging.getLogger(__name__)

# Divisor used to scale every value during cleaning.
VALUE_DIVISOR = 100

# Composite key of a data point in a series.
SERIES_PERIOD_KEYS = ("series_reference", "time_period")

# yyyy.MM with a month from 01 to 12.
_MONTHLY_PERIOD = r"\A[0-9]{4}\.(?:0[1-9]|1[0-2])\z"


def parse_valid_rows(
    cells: DataFrame, required: Sequence[str] = SERIES_PERIOD_KEYS
) -> DataFrame:
    """Keep rows with all `required` values and a numeric `data_value`; parse and scale only `data_value`."""
    for name in required:
        cells = cells.filter(~quoted_col(name).cast("string").isin(*MISSING_MARKERS))
    scaled_value = to_number(F.col("data_value")) / VALUE_DIVISOR
    return with_column_no_pushdown(cells, "data_value", scaled_value).dropna(
        subset="data_value"
    )


def clean(cells: DataFrame, required: Sequence[str] = SERIES_PERIOD_KEYS) -> DataFrame:
    """Apply `parse_valid_rows` and replace missing-value markers with null."""
    valid_df = parse_valid_rows(cells, required)
    return valid_df.withColumns(
        {
            name: null_if_missing(quoted_col(name))
            for name, dtype in valid_df.dtypes
            if dtype == "string"
        }
    )


def clean_and_load(
    spark: SparkSession,
    files: CsvFiles,
    csv_path: str,
    dataset: str,
    table: str,
    required: Sequence[str] = SERIES_PERIOD_KEYS,
    detect_types: bool = False,
) -> int:
    """Clean a series CSV, export it as CSV and load the export into a table; return the cleaned row count.

    Columns other than `data_value` remain strings unless they have a declared type or `detect_types` is set.
    """
    cleaned_df = clean(with_normalized_names(files.by_name(spark)), required)
    return export_and_load(
        with_inferred_types(cleaned_df) if detect_types else cleaned_df,
        csv_path,
        dataset,
        table,
    )


def quarantine_rejects(cells: DataFrame, path: str) -> int:
    """Write the raw rows that `clean` drops to Parquet with a `reason` column; return the row count."""
    reason = (
        F.when(null_if_missing(F.col("data_value")).isNull(), "missing_value")
        .when(to_number(F.col("data_value")).isNull(), "not_numeric")
        .when(null_if_missing(F.col("series_reference")).isNull(), "missing_reference")
        .when(null_if_missing(F.col("time_period")).isNull(), "missing_period")
    )
    count = storage.write_parquet(
        cells.withColumn("reason", reason).dropna(subset="reason"), path
    )
    log.info("quarantined %d rows in %s", count, path)
    return count


def upsert_revisions(cells: DataFrame, table: str) -> None:
    """Upsert a batch into a table that holds the latest value per series and period.

    The row with the highest `line_pos` is kept, so batches can be replayed or arrive out of order. The
    first batch creates the table, and a failed batch leaves it unchanged.
    """
    spark = cells.sparkSession
    revisions = parse_valid_rows(cells).select(
        *SERIES_PERIOD_KEYS, "data_value", "line_pos"
    )
    if spark.catalog.tableExists(table):
        revisions = catalog.read_table(spark, table).unionByName(revisions)
    count = catalog.replace_table(
        latest_per_key(revisions, SERIES_PERIOD_KEYS, ["line_pos"]), table
    )
    log.info("%s now holds %d values", table, count)


def get_latest_monthly_values(cells: DataFrame) -> DataFrame:
    """Return the latest valid value for each series and yyyy.MM period.

    There are only 120,000 such periods, which bounds the rows per series regardless of the number of revisions.
    """
    monthly_df = parse_valid_rows(
        cells.filter(F.col("time_period").rlike(_MONTHLY_PERIOD))
    )
    return monthly_df.groupBy(*SERIES_PERIOD_KEYS).agg(
        F.max_by("data_value", "line_pos").alias("data_value")
    )


def period_changes(cells: DataFrame) -> DataFrame:
    """Return each monthly value with the previous available one in its series and their ratio, `growth_factor`."""
    series_window = Window.partitionBy("series_reference").orderBy("time_period")
    return (
        get_latest_monthly_values(cells)
        .withColumn("previous_period", F.lag("time_period").over(series_window))
        .withColumn("previous_value", F.lag("data_value").over(series_window))
        .withColumn("growth_factor", F.try_divide("data_value", "previous_value"))
    )


def fit_trends(cells: DataFrame, months_ahead: int = 12) -> DataFrame:
    """Fit a least-squares line to each series with at least two periods and forecast `months_ahead` months."""
    month_index = F.substring("time_period", 1, 4).cast("int") * 12 + F.substring(
        "time_period", 6, 2
    ).cast("int")
    slope = F.regr_slope("data_value", "month")
    return (
        get_latest_monthly_values(cells)
        .withColumn("month", month_index)
        .groupBy("series_reference")
        .agg(
            F.count("*").alias("period_count"),
            slope.alias("monthly_slope"),
            (
                F.avg("data_value")
                + slope * (F.max("month") + months_ahead - F.avg("month"))
            ).alias("forecast_value"),
        )
        .filter(F.col("period_count") >= 2)
    )


def quantiles_by_unit(
    cells: DataFrame, percents: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Compute approximate percentiles of the valid values per `units`, with a rank error of at most 0.01%."""
    estimates = F.percentile_approx(
        "data_value", [percent / 100 for percent in percents], 10_000
    )
    estimates = F.map_from_arrays(F.lit(list(percents)), estimates)
    return (
        limit_partitions(parse_valid_rows(cells))
        .groupBy("units")
        .agg(F.count("*").alias("value_count"), estimates.alias("estimates"))
        .select("*", F.explode("estimates").alias("percent_no", "quantile_value"))
        .select("units", "percent_no", "value_count", "quantile_value")
    )
