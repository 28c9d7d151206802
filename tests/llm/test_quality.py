from __future__ import annotations

import math
import re

import numpy as np
import pytest
import regex
from pyspark.sql.functions import lit

from keepline.llm import quality, queries
from keepline.session import create_local_dataframe
from tests.llm.support import EDGE_CASE_TEXTS, documents, uses_python_udf
from tests.support import data_folder, pairwise_auc

LABEL_SCHEMA = "doc_id long, quality int"


def test_held_out_accuracy_without_python_udfs(spark):
    folder = data_folder("sf0.1")
    scored_df = queries.score_quality(spark, folder)
    assert not uses_python_udf(scored_df)
    rows = (
        scored_df.filter("held_out")
        .join(queries.read_table(spark, folder, "labels"), "doc_id")
        .collect()
    )
    assert all(row.predicted == (row.score >= 0.5) for row in rows)
    assert np.mean([row.predicted == row.quality for row in rows]) >= 0.93
    assert pairwise_auc([(row.quality, row.score) for row in rows]) >= 0.85


def test_computes_statistics_for_known_text(spark):
    stats = (
        quality.with_statistics(documents(spark, ["The cat. cat.\n\nNo 42 $$"]))
        .first()
        .statistics
    )
    assert (
        stats.words,
        stats.lines,
        stats.distinct_word_share,
        stats.finished_line_share,
    ) == (6, 2, 5 / 6, 0.5)
    assert (stats.capital_share, stats.digit_share, stats.symbol_share) == (
        2 / 23,
        2 / 23,
        2 / 23,
    )


def reference_statistics(text: str) -> dict[str, float]:
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line]
    per_word, per_line, per_char = (
        1 / max(len(sequence), 1) for sequence in (words, lines, text)
    )
    return {
        "words": len(words),
        "lines": len(lines),
        "word_length": len(text) * per_word,
        "line_length": len(text) * per_line,
        "distinct_word_share": len(set(words)) * per_word,
        "distinct_line_share": len(set(lines)) * per_line,
        "short_word_share": sum(len(word.encode()) <= 3 for word in words) * per_word,
        "capital_share": len(regex.findall(r"\p{Lu}", text)) * per_char,
        "digit_share": len(re.findall("[0-9]", text)) * per_char,
        "symbol_share": len(regex.findall(r"[!#$%&*+/<=>@\\^_{|}~\p{So}]", text))
        * per_char,
        "sentence_ends_per_word": text.count(".") * per_word,
        "finished_line_share": sum(line.endswith(".") for line in lines) * per_line,
    }


def test_fitted_model_scores_match_python_reference(spark):
    docs, labels = (
        queries.read_table(spark, data_folder("sf0.01"), table)
        for table in ("documents", "labels")
    )
    model = quality.fit(docs, labels)
    texts_df = docs.select("doc_id", "text").union(documents(spark, EDGE_CASE_TEXTS))
    assert model.weights
    for row in quality.with_statistics(quality.score(texts_df, model)).collect():
        assert row.statistics.asDict() == pytest.approx(
            reference_statistics(row.text or "")
        )
        margin = model.intercept
        for rule, weight in model.weights.items():
            margin += weight * all(
                (row.statistics[cond.statistic] > cond.threshold) == cond.above
                for cond in rule
            )
        assert row.quality_score == pytest.approx(1 / (1 + math.exp(-margin)))


def test_recovers_known_conjunction_with_sparse_rules():
    values = np.random.default_rng(5).random((3000, len(quality.STATISTICS)))
    labels = ((values[:, 0] > 0.5) & (values[:, 3] <= 0.3)).astype(float)
    rules = quality.extract_rules(values, labels, trees=20, depth=3, seed=1)
    features = np.array([quality._matches_rule(rule, values) for rule in rules])
    intercept, weights = quality.fit_lasso_logistic(features, labels, 0.005)
    assert ((weights @ features + intercept > 0) == labels).mean() > 0.98
    assert 0 < np.count_nonzero(weights) < len(rules) / 3
    # At the optimum, no rule's gradient magnitude exceeds the L1 penalty.
    residuals = labels - 1 / (1 + np.exp(-(weights @ features + intercept)))
    assert np.abs(features @ residuals / len(labels)).max() < 0.0055


def test_compiled_rules_handle_edge_case_rows_and_column_collisions(spark):
    many_words = quality.Condition("words", True, 2)
    single_line = quality.Condition("lines", False, 1)
    model = quality.RuleEnsemble(
        -1.0, {(many_words,): 1.0, (many_words, single_line): 2.0}
    )
    assert model.describe()[0] == "+2.00 if words > 2 and lines <= 1"
    docs = documents(spark, [None, "", "a\nb c", "a\nb c", "a " * 500_000], [None] * 5)
    scored_df = quality.score(
        docs.withColumns({"quality_score": lit("x"), "words": lit(0)}), model
    )
    assert [row.quality_score for row in scored_df.collect()] == pytest.approx(
        1 / (1 + np.exp([1, 1, 0, 0, -2]))
    )
    assert quality.score(docs.limit(0), model).count() == 0


@pytest.mark.parametrize(
    ("labels", "expected"),
    [
        ([], 0.5),
        ([(0, 1), (0, 1), (1, 1), (2, None), (3, 7), (None, 0), (99, 0)], 0.75),
    ],
)
def test_uninformative_labels_fall_back_to_smoothed_mean(spark, labels, expected):
    docs = documents(spark, EDGE_CASE_TEXTS)
    scored_df = quality.score(
        docs, quality.fit(docs, create_local_dataframe(spark, labels, LABEL_SCHEMA))
    )
    assert [row.quality_score for row in scored_df.collect()] == pytest.approx(
        [expected] * len(EDGE_CASE_TEXTS)
    )
