"""Publish the rows of any DataFrame to a topic. Any delivery failure fails the job."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluiceway.functions.json_values import to_json_text
from sluiceway.functions.text import quoted_col
from sluiceway.sources.topics import Topic

log = logging.getLogger(__name__)


def publish_text(rows: DataFrame, column: str, topic: Topic) -> int:
    """Publish each non-null value of a string column as an unkeyed message, and return the message count."""
    count = topic.send(rows.filter(quoted_col(column).isNotNull()), quoted_col(column))
    log.info("published %d values of %s", count, column)
    return count


def publish_json(rows: DataFrame, topic: Topic, key: str | None = None) -> int:
    """Publish each row as JSON with an optional constant key, omitting null fields, and return the message count."""
    count = topic.send(
        rows, to_json_text(F.struct(*map(quoted_col, rows.columns))), key
    )
    log.info("published %d rows", count)
    return count


def publish_ordered(
    rows: DataFrame,
    topic: Topic,
    key_column: str,
    order: Sequence[str],
    send_id: str | None = None,
) -> int:
    """Publish each row as JSON, sorted by `order` within each key, and return the message count.

    Null keys are replaced with an empty string, because unkeyed messages have no ordering guarantee.
    """
    key = F.coalesce(quoted_col(key_column).cast("string"), F.lit(""))
    count = topic.send(
        rows,
        to_json_text(F.struct(*map(quoted_col, rows.columns))),
        key,
        order,
        send_id,
    )
    log.info("published %d rows by %s", count, key_column)
    return count
