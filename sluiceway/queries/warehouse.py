"""Queries that report on the word count and business survey warehouse tables and create partitioned copies."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sluiceway.plans import business_figures, words
from sluiceway.queries import sql_parts as sql
from sluiceway.queries.workspace import read_input, open_workspace
from sluiceway.sources import partitions


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 (corpus, word) pairs by total count, in descending order."""
    with open_workspace(spark, data_dir) as workspace:
        return words.top_overall(spark.table(workspace.input_as_table("word_counts")))


TOP_WORDS_SQL = """
SELECT corpus, word, CAST(sum(word_count) AS BIGINT) AS total_count
FROM word_counts
GROUP BY ALL
ORDER BY total_count DESC NULLS LAST, corpus NULLS FIRST, word NULLS FIRST
LIMIT 20
"""


def top_words_per_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent words in each corpus."""
    return words.top_by_corpus(read_input(spark, data_dir, "word_counts"))


TOP_WORDS_PER_CORPUS_SQL = """
SELECT corpus, CAST(row_number() OVER (PARTITION BY corpus ORDER BY sum(word_count) DESC, word) AS INT) AS rank_no,
       word, CAST(sum(word_count) AS BIGINT) AS total_count
FROM word_counts
WHERE word IS NOT NULL AND word_count IS NOT NULL
GROUP BY corpus, word
QUALIFY rank_no <= 20
"""


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct words per corpus and across all corpora."""
    return words.vocabulary_sizes(read_input(spark, data_dir, "word_counts"))


def top_survey_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 totals of survey values that are valid integers, in descending order."""
    with open_workspace(spark, data_dir) as workspace:
        return business_figures.top_totals(
            spark.table(workspace.input_as_table("survey_values"))
        )


TOP_SURVEY_VALUES_SQL = f"""
SELECT variable_name, variable_code, survey_year, value_text, variable_name || variable_code AS name_code,
       CAST(sum({sql.integer("value_text")}) AS BIGINT) AS total_count
FROM survey_values
GROUP BY ALL
HAVING total_count IS NOT NULL
ORDER BY total_count DESC, variable_name NULLS FIRST, variable_code NULLS FIRST, survey_year NULLS FIRST, value_text
LIMIT 10
"""


def survey_write_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a copy of the survey table with its top totals of 10 million or more, adding a random age."""
    with open_workspace(spark, data_dir) as workspace:
        table = workspace.input_as_copy("survey_values")
        business_figures.write_back_top_totals(spark, table, min_value=10_000_000)
        return spark.table(table)


def survey_yearly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each variable's yearly total and year-over-year change."""
    return business_figures.yearly_totals(read_input(spark, data_dir, "survey_values"))


SURVEY_YEARLY_TOTALS_SQL = f"""
WITH totals AS (
    SELECT variable_code, survey_year, count(*) AS value_count, sum(figure) AS total
    FROM (SELECT *, {sql.integer("value_text")} AS figure FROM survey_values)
    WHERE variable_code IS NOT NULL AND survey_year IS NOT NULL AND figure IS NOT NULL
    GROUP BY ALL
)
SELECT t.variable_code, t.survey_year, t.value_count, CAST(t.total AS BIGINT) AS total_value,
       CAST(t.total - earlier.total AS BIGINT) AS yearly_change
FROM totals AS t LEFT JOIN totals AS earlier
  ON earlier.variable_code = t.variable_code AND CAST(earlier.survey_year AS HUGEINT) + 1 = t.survey_year
"""


def survey_cast_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that fail a safe integer cast per variable and year, and report the most frequent one."""
    return business_figures.cast_audit(read_input(spark, data_dir, "survey_values"))


SURVEY_CAST_AUDIT_SQL = f"""
SELECT variable_code, survey_year, count(figure) AS integer_rows, count(*) - count(value_text) AS null_rows,
       count(value_text) - count(figure) AS lost_rows,
       first(value_text ORDER BY repeats DESC, value_text)
           FILTER (figure IS NULL AND value_text IS NOT NULL) AS top_lost_value
FROM (
    SELECT *, {sql.integer("value_text")} AS figure,
           count(*) OVER (PARTITION BY variable_code, survey_year, value_text) AS repeats
    FROM survey_values
)
GROUP BY ALL
"""


def partition_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy user requests that have a timestamp into a table partitioned by UTC date and read it back."""
    return spark.table(_partition_requests_by_day(spark, data_dir))


PARTITION_BY_DATE_SQL = f"""
SELECT *, CAST({sql.utc("requested_at")} AS DATE) AS request_day FROM user_changes WHERE requested_at IS NOT NULL
"""


def partition_window_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the user requests by day and read a 6.5-day range using partition pruning."""
    table = _partition_requests_by_day(spark, data_dir)
    start = datetime(2025, 4, 20, 12)
    end = datetime(2025, 4, 27)
    return partitions.read_time_range(
        spark, table, "requested_at", "request_day", start, end
    )


PARTITION_WINDOW_READ_SQL = """
SELECT * FROM user_changes
WHERE requested_at >= TIMESTAMPTZ '2025-04-20 12:00:00+00' AND requested_at < TIMESTAMPTZ '2025-04-27 00:00:00+00'
"""


def partition_by_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the word counts into a range-partitioned table with boundaries 0, 1, ..., 21 and read it back."""
    with open_workspace(spark, data_dir) as workspace:
        source = workspace.input_as_table("word_counts")
        target = workspace.table("by_range")
        partitions.copy_partitioned_by_range(
            spark, source, target, "word_count", first=0, last=21
        )
        return spark.table(target)


PARTITION_BY_RANGE_SQL = """
SELECT *, CAST(len(list_filter(range(22), lambda bound: bound <= word_count)) AS INT) AS bucket_no
FROM word_counts
WHERE word_count IS NOT NULL
"""


def _partition_requests_by_day(spark: SparkSession, data_dir: str) -> str:
    with open_workspace(spark, data_dir) as workspace:
        source = workspace.input_as_table("user_changes")
        target = workspace.table("by_day")
        partitions.copy_partitioned_by_day(
            spark, source, target, "requested_at", "request_day"
        )
        return target
