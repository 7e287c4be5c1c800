"""Jobs for CSV files of resident records (name, age and city)."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.functions.numbers import to_integer
from sluiceway.functions.text import fill_template
from sluiceway.sources.csv_files import CsvFiles, write_csv, write_csv_if_not_empty

log = logging.getLogger(__name__)

# Default template for describing a resident.
SENTENCE_TEMPLATE = "{full_name} is {age} years old and lives in {city}."


def sentences(residents: DataFrame, template: str = SENTENCE_TEMPLATE) -> DataFrame:
    """Render `template` into a `sentence` column for each resident."""
    return residents.select(fill_template(template).alias("sentence"))


def export_min_age(
    spark: SparkSession,
    files: CsvFiles,
    output_path: str,
    min_age: int = 20,
    rejects_path: str | None = None,
) -> int:
    """Export residents aged `min_age` or older with their values unchanged, and return the row count.

    An existing export is overwritten only if at least one row matches. Rows whose age is not an integer go
    to `rejects_path`. If it is not set, such rows raise `ValueError` before anything is written.
    """
    residents = files.by_name(spark)
    age = to_integer(F.col("age"))
    invalid_df = residents.filter(age.isNull())
    if rejects_path:
        log.info(
            "set aside %d rows without a valid age in %s",
            write_csv(invalid_df, rejects_path),
            rejects_path,
        )
    elif invalid_row := invalid_df.first():
        raise ValueError(f"the age {invalid_row['age'] or ''!r} is not an integer")
    count = write_csv_if_not_empty(residents.filter(age >= min_age), output_path)
    log.info("wrote %d rows to %s", count, output_path)
    return count
