"""Parse individual CSV lines into cells, for cases that Spark's CSV reader does not cover.

Spark's reader needs the schema up front and does not expose each line's cell count, which makes it
unsuitable for header parsing and line validation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a comma followed by an RFC 4180 cell. An unclosed quote extends to the end of the line.
_CELL = r',((?:"(?:[^"]++|"")*+"?)?[^,]*+)'
_QUOTED_CELL = r'(?s)\A"((?:[^"]++|"")*+)"?(.*)\z'


def is_blank(line: Column) -> Column:
    """Return whether a line is empty or contains only spaces."""
    return F.trim(line) == ""


def has_open_quote(line: Column) -> Column:
    """Return whether a line has an odd number of double quotes."""
    return (F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))) % 2 == 1


def split_cells(line: Column) -> Column:
    """Split a CSV line into an array of unquoted, untrimmed strings."""
    raw_cells = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CELL))
    return F.when(line.contains('"'), F.transform(raw_cells, _unquote)).otherwise(
        F.split(line, ",")
    )


def _unquote(cell: Column) -> Column:
    content = F.replace(
        F.regexp_replace(cell, _QUOTED_CELL, "$1$2"), F.lit('""'), F.lit('"')
    )
    return F.when(cell.startswith('"'), content).otherwise(cell)
