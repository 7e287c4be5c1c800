"""Data profiling and type inference for string columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluiceway.functions.dates import to_iso_date
from sluiceway.functions.numbers import to_integer, to_number
from sluiceway.functions.text import MISSING_MARKERS, quoted_col, null_if_missing
from sluiceway.operators.grouping import most_frequent
from sluiceway.operators.placement import limit_partitions

# Candidate types and their parsers, narrowest first.
_TYPE_PARSERS = {"bigint": to_integer, "double": to_number, "date": to_iso_date}

# HyperLogLog sketches with 2**14 registers have a standard error of 0.8%.
_SKETCH_BITS = 14


def infer_types(df: DataFrame) -> DataFrame:
    """Return one row per string column with its `column_name`, `inferred_type` and `missing_cells` count.

    The inferred type is the narrowest that fits every non-missing value. All rows are checked in a
    single pass, so the result does not depend on row order.
    """
    value, value_type = F.col("value"), F.col("kind")
    type_matches = [
        F.when(parse(value).isNotNull(), name) for name, parse in _TYPE_PARSERS.items()
    ]
    # Numbers and dates start with a space, sign, decimal point or digit, all of which sort before a colon.
    narrowest_type = F.coalesce(
        F.when(value < ":", F.coalesce(*type_matches)), F.lit("string")
    )
    type_counts = (
        _unpivot_columns(df, df.columns)
        .groupBy(
            "column_name",
            F.when(~value.isin(*MISSING_MARKERS), narrowest_type).alias("kind"),
        )
        .count()
    )
    types = F.sort_array(F.collect_set(value_type))
    inferred_type = F.when(F.size(types) == 1, types[0]).when(
        types == F.lit(["bigint", "double"]), "double"
    )
    missing_count = count_where(value_type.isNull(), F.col("count"))
    return (
        _add_placeholder_rows(type_counts, df.columns)
        .groupBy("column_name")
        .agg(
            inferred_type.otherwise("string").alias("inferred_type"),
            missing_count.alias("missing_cells"),
        )
    )


def apply_types(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast each string column to its type from `infer_types`, converting missing values to null."""
    return df.select(
        *[
            null_if_missing(quoted_col(name)).cast(types[name]).alias(name)
            for name in df.columns
        ]
    )


def with_inferred_types(rows: DataFrame) -> DataFrame:
    """Run `infer_types` on the string columns and cast them accordingly. Triggers a full scan."""
    string_columns = [
        quoted_col(name) for name, dtype in rows.dtypes if dtype == "string"
    ]
    inferred = (
        infer_types(rows.select(string_columns)).collect() if string_columns else []
    )
    return rows.withColumns(
        {
            name: null_if_missing(quoted_col(name)).cast(dtype)
            for name, dtype, _ in inferred
        }
    )


def profile_text(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the null, empty and distinct counts, maximum length and most frequent value of each string column."""
    value, count = F.col("value"), F.col("count")
    return (
        _add_placeholder_rows(
            _unpivot_columns(rows, columns).groupBy("column_name", "value").count(),
            columns,
        )
        .groupBy("column_name")
        .agg(
            count_where(value.isNull(), count).alias("null_count"),
            count_where(value == "", count).alias("empty_count"),
            F.count(value).alias("distinct_count"),
            F.max(F.length(value)).alias("max_length"),
            most_frequent(value, count)["value"].alias("top_value"),
            most_frequent(value, count)["count"].alias("top_count"),
        )
    )


def count_where(condition: Column, count: Column) -> Column:
    """Sum the pre-aggregated `count` over rows matching `condition`, or return 0 if none match."""
    return F.coalesce(F.sum(F.when(condition, count)), F.lit(0))


def with_median_contribution(
    histogram: DataFrame, keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Add `median_share`, whose sum over a group is the exact median of its non-null values.

    `histogram` has one row per group and value. Window size depends on a group's distinct values, not
    its underlying row count, so this suits low-cardinality columns such as age.
    """
    non_null_count = F.when(F.col(value_col).isNotNull(), F.col(count_col))
    window = Window.partitionBy(*keys).orderBy(value_col)
    last_rank = F.sum(non_null_count).over(window)
    total = F.sum(non_null_count).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    median_ranks = [F.shiftright(total + 1, 1), F.shiftright(total + 2, 1)]
    lower, upper = (
        rank.between(last_rank - non_null_count + 1, last_rank).cast("int")
        for rank in median_ranks
    )
    return histogram.withColumn("median_share", (lower + upper) / 2 * F.col(value_col))


def estimate_distinct(rows: DataFrame, key: str, value_col: str) -> DataFrame:
    """Return the `row_count` and approximate `distinct_count` of non-null values per key, then a grand total.

    The total row has `is_total` set. It merges the per-key sketches, so the input is scanned only once.
    """
    # Hash the values first, because HLL sketches ignore empty strings.
    sketches = (
        limit_partitions(rows.filter(F.col(value_col).isNotNull()))
        .groupBy(key)
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(F.xxhash64(value_col), _SKETCH_BITS).alias("sketch"),
        )
    )
    grand_total = sketches.agg(
        F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count"),
        F.hll_union_agg("sketch").alias("sketch"),
    )
    return (
        sketches.withColumn("is_total", F.lit(False))
        .unionByName(
            grand_total.withColumn("is_total", F.lit(True)), allowMissingColumns=True
        )
        .select(
            "is_total",
            key,
            "row_count",
            F.hll_sketch_estimate("sketch").alias("distinct_count"),
        )
    )


def _unpivot_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    return rows.unpivot(
        [], [quoted_col(name) for name in columns], "column_name", "value"
    )


def _add_placeholder_rows(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a row of nulls per column, so that every column is reported even if the table is empty."""
    placeholders = counts.sparkSession.tvf.explode(F.lit(list(columns))).toDF(
        "column_name"
    )
    return counts.unionByName(placeholders, allowMissingColumns=True)
