"""All names, numbers and credentials in these tests are synthetic."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import lit

from keepline.llm import pii, pii_labelers, queries
from keepline.session import checkpoint
from tests.llm.support import EDGE_CASE_TEXTS, documents, uses_python_udf, words
from tests.support import data_folder, explain_plan

BASE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+){3}",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def is_valid(kind: str, value: str) -> bool:
    digits = [int(char) for char in value if char.isdigit()]
    if kind == "card":
        checksum = sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        return 13 <= len(digits) <= 19 and checksum % 10 == 0
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    return kind == "email" or 9 <= len(digits) <= 15


def find_base_spans(text: str | None) -> list[tuple[str, int, int]]:
    matches = (
        (kind, match)
        for kind, pattern in BASE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def test_base_spans_match_reference_regexes(spark):
    rng = random.Random(13)
    fragments = [*" .-+@_(é🙂\n", "a@b.c", "x.y", "1", "25", "007", "256.", "10.0."]
    fragments += ["1.2.3.4", "4111111111111111", "+49 30 "]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(1_500)),
    ]
    detected_df = pii.detect_pii(documents(spark, texts))
    assert not uses_python_udf(detected_df)
    for row in detected_df.collect():
        assert [span[:3] for span in row.pii_spans if span.base] == find_base_spans(
            row.text
        ), row.text


def test_classifier_adds_spans_with_supporting_evidence(spark):
    expected_redactions = {
        "Dear Maria Schmidt, welcome": "Dear [NAME], welcome",
        "ask John Smith or Dr. Okafor Adeyemi": "ask [NAME] or Dr. [NAME]",
        "please call 555-867-5309.": "please call [PHONE].",
        "she was born on 03.04.1985 and lives at 12 Mill Road": "she was born on [BIRTH_DATE] and lives at [ADDRESS]",
        "ssn: 219-09-9999 password=hunter22x": "ssn: [NATIONAL_ID] password=[SECRET]",
        "é🙂 a@b.org 10.0.0.1 4111111111111111 é": "é🙂 [EMAIL] [IP] [CARD] é",
        "+1 (988) 555-2485": "[PHONE]",
    }
    non_pii_texts = [
        "the Old Harbour and Boston University",
        "printed 03.04.1985",
        "order 555-867-5309",
        "1.2.3.400",
    ]
    non_pii_texts += [
        "commit 9fceb02d0ae598e95dc970b74767f19372d61af8",
        "4111111111111112",
        "Maria Maria",
    ]
    non_pii_texts += ["DE89 3704 0044 0532 0130 00"]
    texts = [*expected_redactions, *non_pii_texts]
    actual = sorted(pii.redact(documents(spark, texts)).collect())
    assert [row.text for row in actual] == [
        *expected_redactions.values(),
        *non_pii_texts,
    ]


def test_fitted_classifier_learns_unlisted_names_and_beats_majority_vote(spark):
    rng = random.Random(16)
    given_names, family_names, non_names = (
        [word.title() for word in words(rng, 30)] for _ in range(3)
    )

    def generate_sentence() -> tuple[str, list[tuple]]:
        """Return a text and the span of its injected name, if any. A third of the names follow a cue, and some occur only once."""
        prefix = " ".join(words(rng, 3))
        suffix = " ".join(words(rng, 3))
        if rng.random() < 0.4:
            return (
                f"{prefix}{rng.choice([' ', ' built near '])}{' '.join(rng.sample(non_names, 2))} {suffix}",
                [],
            )
        context = rng.choice([" Dear ", " as told by ", " "])
        is_unseen = context == " as told by " and rng.random() < 0.3
        given_name = rng.choice(
            pii_labelers.GIVEN_NAMES if rng.random() < 0.5 else given_names
        )
        name = (
            " ".join(words(rng, 2)).title()
            if is_unseen
            else f"{given_name} {rng.choice(family_names)}"
        )
        return f"{prefix}{context}{name} {suffix}", [
            ("name", len(prefix + context), len(prefix + context + name))
        ]

    train_df = checkpoint(
        documents(spark, [generate_sentence()[0] for _ in range(3_000)])
    )
    texts, injected_spans = zip(*(generate_sentence() for _ in range(500)))
    test_df = checkpoint(documents(spark, texts))
    model = pii.fit(pii.find_candidates(train_df))
    ground_truth = {
        (doc_id, *span) for doc_id, spans in enumerate(injected_spans) for span in spans
    }

    def compute_precision_recall(classifier: pii.SpanClassifier) -> tuple[float, float]:
        rows = pii.detect_pii(test_df, classifier).collect()
        predicted = {(row.doc_id, *span[:3]) for row in rows for span in row.pii_spans}
        return len(predicted & ground_truth) / len(predicted), len(
            predicted & ground_truth
        ) / len(ground_truth)

    uniform_weights = {
        name: 1.0 for name in model.reliabilities if name not in model.gazetteers
    }
    precision, recall = compute_precision_recall(model)
    assert precision >= 0.98 and recall >= 0.97
    assert (
        compute_precision_recall(
            pii.SpanClassifier(uniform_weights, {}, uniform_weights)
        )[1]
        < 0.75
    )
    assert "Exchange" not in explain_plan(pii.redact(test_df, model))


def test_reliabilities_are_recovered_without_labels():
    rng = np.random.default_rng(14)
    reliabilities = np.array([0.95, 0.85, 0.75, 0.65])
    ground_truth = rng.choice([-1, 1], (50_000, 1))
    votes = np.where(
        rng.random((50_000, 4)) < reliabilities, ground_truth, -ground_truth
    ) * (rng.random((50_000, 4)) < 0.7)
    estimates = pii.estimate_reliabilities(
        *np.unique(votes, axis=0, return_counts=True)
    )
    assert estimates == pytest.approx(reliabilities, abs=0.02)


def test_handles_edge_case_rows_column_collisions_and_empty_input(spark):
    adversarial_text = (
        "@ " + "a" * 300_000 + " " + "1" * 300_000 + " x@" + "b." * 50_000 + "c"
    )
    texts = [None, "", "é a@b.c " * 20_000, "a@b.c", "a@b.c", adversarial_text]
    docs = documents(spark, texts, [None] * len(texts)).withColumns(
        {"key": lit(1), "kind": lit(2)}
    )
    redacted_df = pii.redact(docs)
    assert redacted_df.columns == docs.columns
    actual = sorted((row.text for row in redacted_df.collect()), key=str)
    expected = [
        None,
        "",
        "é [EMAIL] " * 20_000,
        "[EMAIL]",
        "[EMAIL]",
        adversarial_text[:600_004] + "[EMAIL]",
    ]
    assert actual == sorted(expected, key=str)
    assert pii.detect_pii(docs.limit(0).withColumn("pii_spans", lit(0))).count() == 0


def test_find_personal_data_matches_reference(spark):
    folder = data_folder("sf0.01")
    docs = queries.read_table(spark, folder, "documents")
    rows = queries.find_personal_data(spark, folder).join(docs, "doc_id").collect()
    for row in rows:
        spans = find_base_spans(row.text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in BASE_PATTERNS
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
    assert 0 < sum(bool(row.spans) for row in rows) < 0.15 * len(rows)
