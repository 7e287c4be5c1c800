"""PII detection and redaction using only column expressions.

Well-formed emails, IP addresses, card numbers and international phone numbers are *certain* matches.
Looser patterns generate additional candidate spans, which may overlap. Boosted trees score each
candidate on its format and context, and it is accepted if it meets the calibrated threshold for its
kind. Detection and redaction are row-local, so they require no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from sluiceway.functions.text import quoted_col
from sluiceway.llm import pii_rules
from sluiceway.llm.arrays import nested_literal, let, running
from sluiceway.llm.boosting import BoostedTrees, FeatureSetCounts, fit_boosted_trees
from sluiceway.llm.pii_rules import KINDS
from sluiceway.llm.workers import sanitized_text

SPANS_TYPE = "array<struct<kind: string, start: int, end: int, certain: boolean, probability: double>>"
_CALIBRATION_FOLDS = 4
_MIN_OVERLAP = 0.8


@dataclass(frozen=True)
class PiiDetector:
    """Calibrated `trees` that score candidates, and the minimum probability to accept each PII kind."""

    trees: BoostedTrees
    thresholds: Mapping[str, float]


def fit_detector(
    examples: DataFrame, false_negative_cost: float = 2.0, max_feature_sets: int = 2**16
) -> PiiDetector:
    """Train on texts labeled with PII `spans` (kind, start, end), such as those from `generate_synthetic_examples`.

    A quarter of the texts is held out to calibrate the trees and select thresholds that minimize false
    positives plus `false_negative_cost` times false negatives. Only the `max_feature_sets` most frequent
    feature combinations are used. Candidates of a kind with no examples are never accepted.
    """
    candidates = pii_rules.find_matches(sanitized_text(), pii_rules.CANDIDATE_PATTERNS)
    is_held_out = F.pmod(F.xxhash64("text"), F.lit(_CALIBRATION_FOLDS)) == 0
    candidate = F.col("candidate")
    is_positive = F.coalesce(
        F.exists("spans", lambda span: _matches_candidate(span, candidate)),
        F.lit(False),
    )
    count_rows = (
        examples.select(
            "spans",
            is_held_out.alias("held_out"),
            F.explode(candidates).alias("candidate"),
        )
        .select(
            "held_out",
            "candidate.kind",
            pii_rules.features(candidate).alias("features"),
            is_positive.alias("right"),
        )
        .groupBy("held_out", "kind", "features")
        .agg(
            F.count_if(F.col("right")).alias("positives"),
            F.count_if(~F.col("right")).alias("negatives"),
        )
        .orderBy(
            (F.col("positives") + F.col("negatives")).desc(), "features", "held_out"
        )
        .take(max_feature_sets)
    )
    held_out = [row for row in count_rows if row.held_out]
    trees = fit_boosted_trees(
        _to_feature_set_counts([row for row in count_rows if not row.held_out])
    ).calibrated(_to_feature_set_counts(held_out))
    by_kind = {
        kind: _to_feature_set_counts([row for row in held_out if row.kind == kind])
        for kind in KINDS
    }
    return PiiDetector(
        trees,
        {
            kind: _find_min_cost_threshold(trees, counts, false_negative_cost)
            for kind, counts in by_kind.items()
        },
    )


def with_pii_spans(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Add `pii_spans`, sorted by `start`. Ties put certain spans first, then follow the order of `KINDS`.

    Character offsets are zero-based and `end` is exclusive. Certain spans are always kept, with probability
    1. Accepted candidates are kept unless nested in another span. Empty or null text has no spans.
    """
    thresholds = nested_literal(dict(detector.thresholds), "map<string, double>")

    def score_candidate(match: Column) -> Column:
        return _build_span(
            match, False, let(pii_rules.features(match), detector.trees.probability)
        )

    def detect_spans(text: Column) -> Column:
        valid_matches = F.filter(
            pii_rules.find_matches(text, pii_rules.CERTAIN_PATTERNS), pii_rules.is_valid
        )
        certain_spans = F.transform(
            valid_matches, lambda match: _build_span(match, True, F.lit(1.0))
        )
        candidates = F.transform(
            pii_rules.find_matches(text, pii_rules.CANDIDATE_PATTERNS), score_candidate
        )
        accepted_spans = F.filter(
            candidates, lambda span: span["probability"] >= thresholds[span["kind"]]
        )
        resolved_spans = _sort_spans(
            _drop_nested_spans(F.concat(certain_spans, accepted_spans)), _span_sort_key
        )
        return F.when(text.rlike(pii_rules.ANY_HINT), resolved_spans).otherwise(
            F.array().cast(SPANS_TYPE)
        )

    return docs.withColumn("pii_spans", let(sanitized_text(), detect_spans))


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span in `text` with a placeholder such as `[EMAIL]`. `spans` must be a column sorted by start.

    Overlapping spans merge into the first span's placeholder. Text with no spans is unchanged, including null text.
    """

    def replace_spans(chars: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(chars, start + 1, end - start), "")

        def render_segment(span: Column, i: Column) -> Column:
            segment = F.concat(
                slice_text(max_ends[i], span["start"]),
                F.lit("["),
                F.upper(span["kind"]),
                F.lit("]"),
            )
            return F.when(span["start"] >= max_ends[i], segment)

        trailing_text = slice_text(F.element_at(max_ends, -1), F.size(chars))
        return F.concat(
            F.array_join(F.transform(spans, render_segment), ""), trailing_text
        )

    chars_expr = F.split(F.make_valid_utf8(text), "")
    redacted = let(
        chars_expr,
        lambda chars: let(
            _running_max_end(spans), lambda max_ends: replace_spans(chars, max_ends)
        ),
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(text)


def redact(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Replace PII in `text` with placeholders, preserving all rows and columns."""
    annotated = with_pii_spans(
        docs.select("text", F.struct(*map(quoted_col, docs.columns)).alias("row")),
        detector,
    )
    redacted = redact_spans(F.col("text"), F.col("pii_spans"))
    return annotated.select(
        *[
            (redacted if name == "text" else F.col("row")[name]).alias(name)
            for name in docs.columns
        ]
    )


def _build_span(match: Column, is_certain: bool, probability: Column) -> Column:
    fields = [match[name].alias(name) for name in ("kind", "start", "end")]
    return F.struct(
        *fields, F.lit(is_certain).alias("certain"), probability.alias("probability")
    )


def _drop_nested_spans(spans: Column) -> Column:
    def widest_first_key(span: Column) -> Column:
        return F.struct(
            span["start"], -span["end"], ~span["certain"], -span["probability"]
        )

    def drop_nested(ordered: Column, max_ends: Column) -> Column:
        return F.filter(
            ordered, lambda span, i: span["certain"] | (span["end"] > max_ends[i])
        )

    return let(
        _sort_spans(spans, widest_first_key),
        lambda ordered: let(_running_max_end(ordered), partial(drop_nested, ordered)),
    )


def _span_sort_key(span: Column) -> Column:
    return F.struct(
        span["start"],
        ~span["certain"],
        F.array_position(F.lit(list(KINDS)), span["kind"]),
    )


def _sort_spans(spans: Column, key: Callable[[Column], Column]) -> Column:
    return F.sort_array(
        F.transform(
            spans, lambda span: F.struct(key(span).alias("key"), span.alias("span"))
        )
    )["span"]


def _running_max_end(spans: Column) -> Column:
    """Return the running maximum of `end` before each span, followed by the overall maximum."""
    return running(spans["end"], lambda max_end, end: F.greatest(max_end, end))


def _matches_candidate(span: Column, candidate: Column) -> Column:
    intersection = F.least(span["end"], candidate["end"]) - F.greatest(
        span["start"], candidate["start"]
    )
    union = F.greatest(span["end"], candidate["end"]) - F.least(
        span["start"], candidate["start"]
    )
    return (span["kind"] == candidate["kind"]) & (intersection >= _MIN_OVERLAP * union)


def _to_feature_set_counts(rows: Sequence[Row]) -> FeatureSetCounts:
    return FeatureSetCounts(
        *(
            np.array([row[name] for row in rows], np.int64)
            for name in ("features", "positives", "negatives")
        )
    )


def _find_min_cost_threshold(
    trees: BoostedTrees, held_out: FeatureSetCounts, false_negative_cost: float
) -> float:
    """Return the lowest-cost threshold, breaking ties by distance to the optimum under perfect calibration."""
    if not held_out.positives.any():
        return 2.0
    thresholds = np.linspace(0.01, 0.99, 99)
    accepted = trees.probabilities(held_out.features) >= thresholds[:, None]
    costs = accepted @ held_out.negatives + false_negative_cost * (
        ~accepted @ held_out.positives
    )
    best_thresholds = thresholds[costs == costs.min()]
    return float(
        best_thresholds[
            np.argmin(np.abs(best_thresholds - 1 / (1 + false_negative_cost)))
        ]
    )
