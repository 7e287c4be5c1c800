"""Date parsing, age calculation and UTC truncation. Results are independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from sluiceway.functions.numbers import floor_div

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Strict yyyy-MM-dd. Year 0000 is rejected because the calendar has no year 0.
_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def to_iso_date(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd date, returning null if it is invalid."""
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))


def age_by_months(birth_date: Column, as_of: date) -> Column:
    """Compute age as floor(elapsed months / 12). Any birth date after `as_of` gives a negative age."""
    return F.floor(F.months_between(F.lit(as_of), birth_date) / 12).cast("int")


def age_by_calendar_sql(text: str, as_of: date | None) -> str:
    """Build SQL for the whole calendar years since the yyyy-MM-dd date in the SQL expression `text`.

    Years are truncated toward zero, and a 29 February birthday falls on 1 March in non-leap years.
    Returns a SQL string for use in persistent views. Without `as_of`, ages are computed from the
    current date at query time.
    """
    birth_date_sql = (
        f"CASE WHEN {text} RLIKE r'{_ISO_DATE}' THEN try_cast({text} AS DATE) END"
    )
    as_of_sql = f"DATE '{as_of.isoformat()}'" if as_of else "current_date()"
    years_sql = f"timestampdiff(YEAR, CAST({birth_date_sql} AS TIMESTAMP_NTZ), CAST({as_of_sql} AS TIMESTAMP_NTZ))"
    return f"CAST({years_sql} AS INT)"


def utc_day(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        floor_div(F.unix_micros(instant), MICROS_PER_DAY).cast("int")
    )


def utc_hour(instant: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_micros(
        floor_div(F.unix_micros(instant), MICROS_PER_HOUR) * MICROS_PER_HOUR
    )
