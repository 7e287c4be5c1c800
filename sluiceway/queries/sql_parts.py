"""DuckDB SQL fragments shared by the SQL constants in the query modules."""

from __future__ import annotations


def integer(expr: str, padded: bool = True) -> str:
    """Build SQL that parses a string as a 64-bit integer, returning null if invalid."""
    padding = " *" if padded else ""
    return f"CASE WHEN regexp_full_match({expr}, '{padding}[+-]?[0-9]+{padding}') THEN TRY_CAST({expr} AS BIGINT) END"


def number(expr: str) -> str:
    """Build SQL that parses a decimal string as a finite double, returning null if invalid."""
    return (
        f"CASE WHEN regexp_full_match({expr}, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *') "
        f"AND isfinite(TRY_CAST({expr} AS DOUBLE)) THEN TRY_CAST({expr} AS DOUBLE) END"
    )


def null_if_missing(expr: str) -> str:
    """Build SQL that replaces missing-value markers with null."""
    return f"CASE WHEN {expr} NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None') THEN {expr} END"


def iso_date(expr: str) -> str:
    """Build SQL that parses a yyyy-MM-dd string as a date, returning null if invalid."""
    return (
        f"CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {expr} >= '0001' "
        f"THEN TRY_CAST({expr} AS DATE) END"
    )


def floored_age(birth_date: str) -> str:
    """Build SQL for age as of 2025-05-08, floored so that any later birth date gives a negative age."""
    return f"CAST(2025 - year({birth_date}) - CAST(strftime({birth_date}, '%m-%d') > '05-08' AS INT) AS INT)"


def calendar_age(birth_date: str) -> str:
    """Build SQL for age as of 2025-05-08, truncated toward zero."""
    return f"CAST((20250508 - CAST(strftime({birth_date}, '%Y%m%d') AS INT)) // 10000 AS INT)"


def utc(timestamp: str) -> str:
    """Build SQL that converts a timestamp to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))"


def valid_json_or_null(expr: str, json_type: str) -> str:
    """Build SQL that returns `expr` if it is valid JSON of type `json_type`, otherwise null.

    NaN and trailing commas are rejected explicitly because DuckDB would accept them.
    """
    without_strings = rf"""regexp_replace({expr}, '(?s)"([^"\\]|\\.)*"', '""', 'g')"""
    return (
        rf"CASE WHEN json_valid({expr}) AND NOT regexp_matches({without_strings}, '(?i)nan|inf|,\s*[\]}}]') "
        f"THEN CASE WHEN json_type({expr}) = '{json_type}' THEN {expr} END END"
    )


def member(json_expr: str, field_name: str) -> str:
    """Build SQL that extracts a top-level field as JSON, using the last occurrence of a duplicate key."""
    reverse_index = (
        f"list_position(list_reverse(json_keys({json_expr})), '{field_name}')"
    )
    return f"list_reverse(json_extract({json_expr}, '$.*'))[{reverse_index}]"


def json_field_text(json_expr: str, field_name: str) -> str:
    """Build SQL that extracts a JSON field as text.

    Strings are unquoted, JSON null becomes SQL null, and other values become compact JSON.
    """
    return f"json_extract_string({member(json_expr, field_name)}, '$')"


def json_field_string(json_expr: str, field_name: str) -> str:
    """Build SQL that returns a JSON field's value if it is a string, otherwise null."""
    return f"CASE WHEN json_type({member(json_expr, field_name)}) = 'VARCHAR' THEN {json_field_text(json_expr, field_name)} END"


def json_field_integer(json_expr: str, field_name: str) -> str:
    """Build SQL that returns a JSON field's value if it is an unquoted 64-bit integer, otherwise null."""
    return integer(f"CAST({member(json_expr, field_name)} AS VARCHAR)", padded=False)


def with_cells(relation: str) -> str:
    """Build a subquery that parses each `line_text` as CSV and adds its fields as a `cells` list column."""
    return f"""(
        SELECT *, list_transform(
            regexp_extract_all(',' || line_text, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1),
            lambda cell: CASE WHEN cell LIKE '"%'
                THEN replace(regexp_replace(cell, '^"((?:[^"]|"")*)"?', '\\1'), '""', '"') ELSE cell END
        ) AS cells
        FROM {relation}
    )"""


# Messages with the payload as `text` if it is valid UTF-8, and as `doc` if it is also a single JSON object.
MESSAGES = f"""(
    SELECT *, {valid_json_or_null("text", "OBJECT")} AS doc
    FROM (SELECT *, try(decode(msg_value)) AS text FROM topic_messages)
)"""

# Latest committed offset for each consumer group and topic partition.
COMMITTED_OFFSETS = """(
    SELECT group_id, topic, partition_no, next_offset
    FROM consumer_offsets
    QUALIFY row_number() OVER (PARTITION BY group_id, topic, partition_no ORDER BY commit_id DESC) = 1
)"""

# Lines of the people CSV files, with their parsed fields in `cells`.
PEOPLE_LINES = with_cells("people_csv")

# Typed rows from the people CSV files, excluding headers and blank lines.
PEOPLE_FILE_ROWS = f"""(
    SELECT file_name, {integer("cells[1]", padded=False)} AS idx, nullif(cells[2], '') AS user_id,
           nullif(cells[3], '') AS first_name, nullif(cells[4], '') AS last_name, nullif(cells[5], '') AS sex,
           nullif(cells[6], '') AS email, nullif(cells[7], '') AS phone, {iso_date("cells[8]")} AS date_of_birth,
           nullif(cells[9], '') AS job_title
    FROM {PEOPLE_LINES}
    WHERE line_no <> 1 AND trim(line_text, ' ') <> ''
)"""


def enrich_people(relation: str) -> str:
    """Build a subquery over typed people rows that uppercases `job_title` and adds `age`.

    DuckDB's `upper` keeps the sharp s (U+00DF) as one character instead of expanding it to SS.
    """
    job_title_expr = "upper(replace(job_title, 'ß', 'ss'))"
    return f"(SELECT * REPLACE ({job_title_expr} AS job_title), {floored_age('date_of_birth')} AS age FROM {relation})"
