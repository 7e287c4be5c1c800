"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from sluiceway.llm import pii, queries
from sluiceway.llm.boosting import FeatureSetCounts, fit_boosted_trees
from sluiceway.llm.pii_examples import generate_synthetic_examples
from tests.helpers import assert_same_rows, make_df, read_input_rows, to_tuples
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
)

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def reference_pii_spans(text: str | None) -> list[tuple]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
        luhn_sum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        if kind == "ip":
            return all(int(octet) <= 255 for octet in value.split("."))
        if kind == "card":
            return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    matches = [
        (kind, match)
        for kind, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    ]
    return sorted(
        ((kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])),
        key=lambda s: s[1],
    )


def collect_spans_by_id(spans_df, certain_only: bool = True) -> dict[int, list[tuple]]:
    return {
        doc_id: [
            (span["kind"], span["start"], span["end"])
            for span in spans
            if span["certain"] or not certain_only
        ]
        for doc_id, spans in to_tuples(spans_df.select("doc_id", "pii_spans"))
    }


@pytest.fixture(scope="module")
def detector(spark):
    return pii.fit_detector(generate_synthetic_examples(spark))


def test_rule_based_spans_match_reference(spark, detector):
    rng = random.Random(0)
    fragments = [
        *"@@..  -+()_%a🙂\n19",
        "b.c",
        "x@y.zz",
        "1.2.3.4",
        "256",
        "007",
        "4111111111111111",
        "+44 20 7946 0958",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        *("".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(2500)),
    ]
    expected = dict(enumerate(map(reference_pii_spans, texts)))
    assert {span[0] for spans in expected.values() for span in spans} == set(
        PII_PATTERNS
    )
    assert (
        collect_spans_by_id(pii.with_pii_spans(documents(spark, texts), detector))
        == expected
    )


def test_handles_long_texts_and_many_matches_without_truncation(spark, detector):
    long_texts = [
        "7" * 300_000,
        "a" * 300_000 + " @",
        "1 " * 150_000,
        "a@" + "b." * 150_000 + "c",
        "+1" + " " * 300_000,
    ]
    docs = documents(spark, [*long_texts, "é me@ex.org" * 1500])
    spans_by_id = collect_spans_by_id(pii.with_pii_spans(docs, detector))
    assert [spans_by_id[i] for i in range(5)] == [
        [],
        [],
        [],
        [("email", 0, 300_003)],
        [],
    ]
    assert spans_by_id[5] == [("email", 11 * i + 2, 11 * i + 11) for i in range(1500)]
    assert (
        pii.redact(docs.where("doc_id = 5"), detector).first().text
        == "é [EMAIL]" * 1500
    )


def test_redacts_based_on_format_and_context(spark, detector):
    redactions = {
        "🙂 Write to jo.doe@mail.example.com or +1 (202) 555-0143.": "🙂 Write to [EMAIL] or [PHONE].",
        "mail: jo [at] example [dot] org today": "mail: [EMAIL] today",
        "Please call 202-555-0143 soon": "Please call [PHONE] soon",
        "from 203.0.113.9 and 2001:db8::8a2e:7334": "from [IP] and [IP]",
        "my card 4111 1111 1111 1112 expired": "my card [CARD] expired",
        "+1 (202) 555-0143 203.100.113.200": "[PHONE] [IP]",
        "SSN: 000-12-3456": "SSN: [SSN]",
        "IBAN XX00 1234 5678 9012 3456 78.": "IBAN [IBAN].",
        'token = "0123456789abcdef0123456789abcdef01234567" ok': 'token = "[SECRET]" ok',
        "ping me@10.0.0.1 now": "ping [EMAIL] now",
    }
    non_pii_texts = [
        None,
        "",
        "Licensed under the Apache License, Version 2.0.",
        "Your order 4111111111111112 left at 12:30:45 on 2024-01-15.",
        "Fixed in commit 0123456789abcdef0123456789abcdef01234567 and build 10.0.19041.1",
        "The file has 1234567890 bytes; see how-to-bake-bread-in-2024 or follow @somebody",
    ]
    rows = [(1, text) for text in [*redactions, *non_pii_texts]] + [
        (None, "a@b.cc")
    ] * 2
    docs = with_conflicting_columns(
        make_df(spark, rows, DOCS_SCHEMA), "pii_spans", "row"
    )
    redacted_df = pii.redact(docs, detector)
    assert redacted_df.columns == docs.columns
    expected = [*redactions.values(), *non_pii_texts, "[EMAIL]", "[EMAIL]"]
    assert_same_rows(
        redacted_df.select("text", "pii_spans"), [(text, "clash") for text in expected]
    )


def test_boosted_trees_have_high_precision_and_recall_on_held_out_sentences(
    spark, detector
):
    held_out_df = generate_synthetic_examples(spark, 19_000).subtract(
        generate_synthetic_examples(spark)
    )
    spans_df = pii.with_pii_spans(held_out_df, detector).where(
        ~F.exists("pii_spans", lambda span: span["certain"])
    )
    outcomes = np.array(
        to_tuples(spans_df.select(F.size("spans") > 0, F.size("pii_spans") > 0))
    )
    true_positives = outcomes.all(axis=1).sum()
    assert (
        len(outcomes) > 2000
        and true_positives / outcomes[:, 0].sum() > 0.97
        and true_positives / outcomes[:, 1].sum() > 0.97
    )


def test_boosted_trees_learn_feature_interaction_and_spark_scores_match_numpy(spark):
    masks = np.arange(16)
    is_positive = (masks & 1 == 1) & (masks & 4 == 0) | (masks == 6)
    model = fit_boosted_trees(
        FeatureSetCounts(masks, 50 * is_positive, 50 * ~is_positive)
    )
    assert np.array_equal(model.probabilities(masks) > 0.5, is_positive)
    calibrated_model = model.calibrated(
        FeatureSetCounts(
            masks, np.where(is_positive, 800, 200), np.where(is_positive, 200, 800)
        )
    )
    assert np.allclose(
        calibrated_model.probabilities(masks),
        np.where(is_positive, 0.8, 0.2),
        atol=0.06,
    )
    scored_df = spark.range(16).select("id", calibrated_model.probability(F.col("id")))
    assert_same_rows(
        scored_df, list(enumerate(calibrated_model.probabilities(masks).tolist()))
    )


def test_untrained_detector_finds_only_rule_based_spans(spark):
    untrained_detector = pii.fit_detector(generate_synthetic_examples(spark, 0))
    spans_df = pii.with_pii_spans(
        documents(spark, ["call 202-555-0143 or a@b.cc"]), untrained_detector
    )
    assert collect_spans_by_id(spans_df, certain_only=False) == {0: [("email", 21, 27)]}


def test_query_matches_reference_without_python_udfs_or_shuffles(spark, standard_dir):
    report = queries.pii_report(spark, standard_dir)
    assert not re.search(
        "Python|Arrow|Pandas|Exchange",
        report._jdf.queryExecution().executedPlan().toString(),
    )
    rows_by_id = {row[0]: row[1:] for row in to_tuples(report)}
    for doc_id, text, *_ in read_input_rows(standard_dir, "documents"):
        *counts, digest, spans = rows_by_id.pop(doc_id)
        expected_spans = [
            ":".join(map(str, span)) for span in reference_pii_spans(text)
        ]
        assert counts == [
            sum(span.startswith(kind) for span in expected_spans)
            for kind in PII_PATTERNS
        ]
        assert digest == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        assert [
            span for span in spans.split(",") if span and not span.startswith("likely_")
        ] == expected_spans
    assert not rows_by_id
