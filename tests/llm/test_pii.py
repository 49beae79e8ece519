"""Tests for PII detection and redaction. All addresses, numbers, names and keys are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest

from laborfisc.llm import jobs, label_model, pii
from tests.compare import physical_plan, table
from tests.llm import brute_force
from tests.llm.corpus import (
    COLUMNS,
    EDGE_CASE_TEXTS,
    with_clashing_columns,
    documents,
    random_text,
)

REDACTION_CASES = {
    "🙂 é write to ana.b+x@mail.example.com.": "🙂 é write to [EMAIL].",
    "10.0.0.1, not 10.0.0.256": "[IP], not 10.0.0.256",
    "card 4111 1111 1111 1111": "card [CARD]",
    "ring +1 (017) 555-7713 now": "ring [PHONE] now",
    "4111111111111111@example.org!": "[EMAIL][CARD]!",
    "call (202) 555-0143 today": "call [TEL] today",
    "4111111111111111 5555555555554444": "[ACCOUNT] [ACCOUNT]",
    "+1 (202) 555-0143 10.20.30.40": "+1 [TEL] [IP]",
    "just 9111111111111111 things": "just 9111111111111111 things",
    "mistyped visa card 4111111111111112": "mistyped visa card [CARD]",
    "IBAN key DE89370400440532013000": "IBAN key [IBAN]",
    "SSN: 123-45-6789": "SSN: [TAXID]",
    "IBAN DE89 3704 0044 0532 0130 00.": "IBAN [IBAN].",
    'token = "0123456789abcdef0123456789abcdef01234567"': 'token = "[SECRET]"',
    "Dear Dr. Quimby, meet Maria Silva": "Dear Dr. [PERSON], meet [PERSON]",
    "she lives at 12 Maple Street": "she lives at [ADDRESS]",
    "ISBN 978-3-16-148410-0": "ISBN 978-3-16-148410-0",
    "order 123 456 7890 of 2021-03-04": "order 123 456 7890 of 2021-03-04",
    "Thomas Park opens at 10": "Thomas Park opens at 10",
}


def test_base_spans_match_reference_patterns(spark, tmp_path):
    rng = random.Random(9)
    fragments = [
        *"@.-+ _(é🙂a\n",
        "1",
        "25",
        "256",
        "007",
        "1.2.3.4",
        "b@c.d",
        "4111111",
        "+49 30 1234",
    ]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(400)]
    texts += ["".join(rng.choices("0123456789 -", k=20)) for _ in range(200)]
    texts += [
        *EDGE_CASE_TEXTS,
        *REDACTION_CASES,
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "0000255.1.1.99999999999",
    ]
    texts += [
        "1 " * 50_000,
        "a@" + "b." * 50_000 + "c",
        f"{random_text(1, 30)} x@y.zz " * 2000,
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))

    results = jobs.personal_data(spark, str(tmp_path)).collect()
    assert len(results) == len(texts)
    for row in results:
        spans = brute_force.base_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        for pii_type in brute_force.PII_PATTERNS:
            assert row[f"n_{pii_type}"] == sum(span[0] == pii_type for span in spans)


def test_classifier_adds_spans_and_redaction_preserves_other_content(spark):
    docs = documents(spark, [*REDACTION_CASES, *EDGE_CASE_TEXTS])
    edge_case_df = table(
        spark,
        COLUMNS,
        [(doc_id, "at a@b.cc", None, None, None) for doc_id in (None, 0)],
    )
    docs = with_clashing_columns(
        docs.union(docs.where("doc_id = 0")).union(edge_case_df)
    )
    redacted = pii.redact(
        pii.find_personal_data(docs.withColumn("raw", docs.text))
    ).collect()
    assert len(redacted) == len(REDACTION_CASES) + len(EDGE_CASE_TEXTS) + 3
    expected = (
        REDACTION_CASES
        | {text: text for text in EDGE_CASE_TEXTS}
        | {"at a@b.cc": "at [EMAIL]"}
    )
    assert {(row.raw, row.text) for row in redacted} == set(expected.items())
    assert {(row.found, row.utf8) for row in redacted} == {("extra", "extra")}


def test_candidate_generation_uses_one_scan_and_no_python_udfs(spark, small_dir):
    plan = physical_plan(
        pii.generate_candidate_spans(
            spark.read.parquet(f"{small_dir}/documents.parquet")
        )
    )
    assert not re.search("Python|Pandas|Arrow", plan)
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)


def test_empty_input_returns_no_rows(spark):
    assert pii.redact(pii.find_personal_data(documents(spark, []))).collect() == []


def test_label_model_recovers_accuracies_and_outperforms_majority_vote():
    rng = np.random.default_rng(10)
    accuracies = np.array([0.95, 0.85, 0.65, 0.6, 0.6])
    true_labels = rng.choice([-1, 1], (60_000, 1))
    shape = (len(true_labels), len(accuracies))
    votes = np.where(rng.random(shape) < accuracies, true_labels, -true_labels) * (
        rng.random(shape) < 0.8
    )
    patterns, counts = np.unique(votes[:50_000], axis=0, return_counts=True)

    estimated = label_model.estimate_accuracies(patterns, counts)
    assert estimated == pytest.approx(accuracies, abs=0.02)
    soft_labels = label_model.compute_posteriors(patterns, estimated)
    weights = label_model.fit_classifier(patterns, soft_labels, counts)
    held_out = votes[50_000:]
    is_positive = true_labels[50_000:, 0] > 0
    majority_accuracy = np.mean((held_out.sum(axis=1) > 0) == is_positive)
    assert np.mean((held_out @ weights > 0) == is_positive) > majority_accuracy + 0.05
