"""Reports on yearly business figures, whose `value_text` is usually but not always an integer."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.functions.draws import random_integer, resolve_seed
from sluiceway.functions.json_values import to_json_text
from sluiceway.functions.numbers import (
    parse_integer_parameter,
    to_bigint_or_fail,
    to_integer,
    wide,
)
from sluiceway.operators.columns import with_column_no_pushdown
from sluiceway.operators.grouping import most_frequent, top_k
from sluiceway.operators.profiling import count_where
from sluiceway.sources import catalog

log = logging.getLogger(__name__)

FIGURE_COLUMNS = ("variable_name", "variable_code", "survey_year", "value_text")
VARIABLE_YEAR_KEYS = ("variable_code", "survey_year")


def top_totals(
    figures: DataFrame, k: int = 10, min_value: int | str | None = None
) -> DataFrame:
    """Return the top `k` totals of identical integer figures in descending order, labelled with `name_code`.

    The grouping key includes `value_text`, so each total is a value multiplied by its row count. Values
    below `min_value` are filtered out. A string `min_value` is rejected unless it parses as an integer.
    """
    value = to_integer(F.col("value_text"))
    counts = figures.groupBy(*FIGURE_COLUMNS).count().withColumn("value", value)
    value_filter = (
        value.isNotNull()
        if min_value is None
        else value >= parse_integer_parameter(min_value)
    )
    totals = counts.filter(value_filter).select(
        *FIGURE_COLUMNS,
        F.concat("variable_name", "variable_code").alias("name_code"),
        to_bigint_or_fail(wide(F.col("value")) * F.col("count"), "a total").alias(
            "total_count"
        ),
    )
    return top_k(totals, "total_count", FIGURE_COLUMNS, k)


def write_back_top_totals(
    spark: SparkSession,
    table: str,
    min_value: int | str,
    k: int = 10,
    seed: int | None = None,
) -> int:
    """Overwrite a table of figures with its `top_totals`, adding a random `age` from 1 to 100 to each row."""
    age = random_integer(
        to_json_text(F.struct(*FIGURE_COLUMNS)), resolve_seed(seed), 1, 100
    ).cast("int")
    count = catalog.replace_table(
        top_totals(spark.table(table), k, min_value).withColumn("age", age), table
    )
    log.info("loaded %d rows into %s", count, table)
    return count


def yearly_totals(figures: DataFrame) -> DataFrame:
    """Count and sum the integer figures per variable and year, and compute the year-over-year change."""
    totals = (
        with_column_no_pushdown(
            figures.dropna(subset=list(VARIABLE_YEAR_KEYS)),
            "value",
            to_integer(F.col("value_text")),
        )
        .dropna(subset="value")
        .groupBy(*VARIABLE_YEAR_KEYS)
        .agg(
            F.count("*").alias("value_count"),
            F.sum(wide(F.col("value"))).alias("total"),
        )
    )
    # Explode each total into its own year and the next, so no single task needs all years of a variable.
    is_same_year = F.col("years_later") == 0
    return (
        totals.withColumn("years_later", F.explode(F.lit([0, 1])))
        .groupBy(
            "variable_code",
            F.try_add("survey_year", "years_later").alias("survey_year"),
        )
        .agg(
            F.max(F.when(is_same_year, F.col("value_count"))).alias("value_count"),
            F.max(F.when(is_same_year, F.col("total"))).alias("total"),
            F.max(F.when(~is_same_year, F.col("total"))).alias("total_before"),
        )
        .dropna(subset="value_count")
        .select(
            *VARIABLE_YEAR_KEYS,
            "value_count",
            to_bigint_or_fail(F.col("total"), "a yearly total").alias("total_value"),
            to_bigint_or_fail(
                F.col("total") - F.col("total_before"), "a yearly change"
            ).alias("yearly_change"),
        )
    )


def cast_audit(figures: DataFrame) -> DataFrame:
    """Count the figures per variable and year that are valid integers, are null, or fail a safe cast."""
    is_integer = F.col("is_integer")
    invalid_text = F.col("lost_text")
    count = F.col("count")
    return (
        figures.withColumn("is_integer", to_integer(F.col("value_text")).isNotNull())
        .groupBy(
            *VARIABLE_YEAR_KEYS,
            "is_integer",
            F.when(~is_integer, F.col("value_text")).alias("lost_text"),
        )
        .count()
        .groupBy(*VARIABLE_YEAR_KEYS)
        .agg(
            count_where(is_integer, count).alias("integer_rows"),
            count_where(~is_integer & invalid_text.isNull(), count).alias("null_rows"),
            count_where(invalid_text.isNotNull(), count).alias("lost_rows"),
            most_frequent(invalid_text, count)["value"].alias("top_lost_value"),
        )
    )
