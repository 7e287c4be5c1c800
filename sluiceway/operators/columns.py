"""Helpers for adding DataFrame columns and normalizing column names."""

from __future__ import annotations

import itertools
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluiceway.functions.csv_cells import is_blank, split_cells
from sluiceway.functions.text import normalize_header


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column so that downstream filters do not recompute it.

    Predicate pushdown inlines a column's expression into every pushed filter. Spark cannot push those
    filters past a generator, so the value is produced by exploding a single-element array.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def with_normalized_names(df: DataFrame) -> DataFrame:
    """Trim and lowercase all column names. Raises `ValueError` if the normalized names collide."""
    names = [name.strip(" ").lower() for name in df.columns]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ValueError(f"columns collide after normalizing: {', '.join(duplicates)}")
    return df.toDF(*names)


def deduplicate_column_names(names: Sequence[str]) -> list[str]:
    """Add a numeric suffix to each name that is empty or duplicates an earlier one, ignoring case."""
    reserved = {name.lower() for name in names}
    seen, unique_names = {""}, []
    for name in names:
        if name.lower() in seen:
            candidates = (f"{name}_{suffix}" for suffix in itertools.count(2))
            name = next(
                candidate
                for candidate in candidates
                if candidate.lower() not in seen | reserved
            )
        seen.add(name.lower())
        unique_names.append(name)
    return unique_names


def parse_header_names(headers: DataFrame) -> DataFrame:
    """Return one row per header cell, with its normalized name and whether that name collides within the header.

    `headers` must have `file_name` and `line_text`. Blank headers produce no rows.
    """
    cells = headers.filter(~is_blank(F.col("line_text"))).withColumn(
        "cells", split_cells(F.col("line_text"))
    )
    cells = cells.withColumn("names", F.transform("cells", normalize_header))
    normalized_name = F.col("names")[F.col("place")]
    return cells.select(
        "file_name", "names", F.posexplode("cells").alias("place", "raw_name")
    ).select(
        "file_name",
        (F.col("place") + 1).alias("column_no"),
        "raw_name",
        normalized_name.alias("column_name"),
        (F.size("names") - F.size(F.array_remove("names", normalized_name)) > 1).alias(
            "collides"
        ),
    )
