"""Array helpers built on Spark's higher-order functions."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_CHUNK = 512


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark would otherwise recompute it for each use in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested literal, such as model parameters, sending it to the JVM in a single call."""
    return F.from_json(F.lit(json.dumps(value, separators=(",", ":"))), data_type)


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute a prefix scan over n integers, returning n + 1 accumulated values starting with 0.

    Appending to an array copies it, so long results are built in chunks.
    """

    def scan_chunk(items: Column, offset: Column) -> Column:
        initial_value = F.aggregate(F.slice(items, 1, offset), F.lit(0), combine)
        return F.aggregate(
            F.slice(items, offset + 1, _CHUNK - 1),
            F.array(initial_value),
            lambda acc, item: F.concat(
                acc, F.array(combine(F.element_at(acc, -1), item))
            ),
        )

    def scan_chunks(items: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(items), F.lit(_CHUNK)),
            lambda offset: scan_chunk(items, offset),
        )

    return F.flatten(let(values, scan_chunks))
