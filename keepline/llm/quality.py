"""A quality classifier that is a short list of readable rules.

Shallow boosted trees are grown on text statistics, and the path to each of their nodes becomes a
conjunctive rule. A lasso logistic regression keeps and weighs a few of the rules, which are then compiled
into one column expression. Scoring therefore runs in the JVM and shuffles nothing.

See Friedman and Popescu, "Predictive learning via rule ensembles" (2008).
"""

from __future__ import annotations

import math
import operator
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    broadcast,
    coalesce,
    col,
    exp,
    greatest,
    length,
    lit,
    octet_length,
    regexp_replace,
    replace,
    size,
    struct,
    when,
    xxhash64,
)

from keepline.llm.tables import bounded_sample, make_temp_column_names

MAX_TRAINING_ROWS = 200_000
STATISTICS = (
    "words",
    "lines",
    "word_length",
    "line_length",
    "distinct_word_share",
    "distinct_line_share",
    "short_word_share",
    "capital_share",
    "digit_share",
    "symbol_share",
    "sentence_ends_per_word",
    "finished_line_share",
)
_BINS = 32
_MIN_LEAF_ROWS = 5


@dataclass(frozen=True, order=True)
class Condition:
    """A statistic compared with a threshold."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, values):
        """Whether it holds, for an array of values or for a column."""
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Log-odds of good quality: an intercept, plus the weight of every rule whose conditions all hold."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, statistics: Column) -> Column:
        """The ensemble as an expression over a struct of the statistics."""
        terms = [lit(self.intercept)]
        for rule, weight in self.weights.items():
            holds = reduce(
                operator.and_,
                (
                    condition.holds(statistics[condition.statistic])
                    for condition in rule
                ),
            )
            terms.append(when(holds, weight).otherwise(0.0))
        # Summing in pairs keeps the expression shallow however many rules there are.
        while len(terms) > 1:
            terms = [
                reduce(operator.add, terms[at : at + 2])
                for at in range(0, len(terms), 2)
            ]
        return 1 / (1 + exp(-terms[0]))

    def describe(self) -> list[str]:
        """The rules in words, weightiest first."""
        ordered = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        return [
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in ordered
        ]


def with_statistics(
    docs: DataFrame, text_col: str = "text", out: str = "statistics"
) -> DataFrame:
    """Add a struct of the ``STATISTICS`` of each whole text. They are all 0 for a null or empty text."""
    text = coalesce(col(text_col), lit(""))
    parts = struct(
        array_remove(F.split(text, r"\s+"), "").alias("words"),
        array_remove(F.split(text, "\n"), "").alias("lines"),
        length(text).alias("chars"),
    )
    [split] = make_temp_column_names(docs, "parts", besides=[out])
    words, lines, chars = (col(split)[name] for name in ("words", "lines", "chars"))

    def share(part: Column, whole: Column) -> Column:
        return part / greatest(whole, lit(1))

    def chars_matching(pattern: str) -> Column:
        return chars - length(regexp_replace(text, pattern, ""))

    values = {
        "words": size(words),
        "lines": size(lines),
        "word_length": share(chars, size(words)),
        "line_length": share(chars, size(lines)),
        "distinct_word_share": share(size(array_distinct(words)), size(words)),
        "distinct_line_share": share(size(array_distinct(lines)), size(lines)),
        "short_word_share": share(
            size(F.filter(words, lambda word: octet_length(word) <= 3)), size(words)
        ),
        "capital_share": share(chars_matching(r"\p{Lu}+"), chars),
        "digit_share": share(chars_matching("[0-9]+"), chars),
        "symbol_share": share(chars_matching(r"[!#$%&*+/<=>@\\^_{|}~\p{So}]+"), chars),
        "sentence_ends_per_word": share(
            chars - length(replace(text, lit("."))), size(words)
        ),
        "finished_line_share": share(
            size(F.filter(lines, lambda line: line.endswith("."))), size(lines)
        ),
    }
    statistics = struct(
        *[values[name].cast("double").alias(name) for name in STATISTICS]
    )
    return docs.withColumn(split, parts).withColumn(out, statistics).drop(split)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _tree_paths(
    bins: np.ndarray,
    edges: list[np.ndarray],
    residuals: np.ndarray,
    rows: np.ndarray,
    depth: int,
    path: Rule = (),
) -> Iterator[tuple[Rule, np.ndarray, bool]]:
    """Grow a regression tree on ``rows``. Yields each node's path, its rows and whether it is a leaf."""
    best_gain, best = 1e-9, None
    for feature in range(len(STATISTICS) if depth else 0):
        counts = np.bincount(bins[rows, feature], minlength=_BINS + 1).cumsum()
        sums = np.bincount(
            bins[rows, feature], residuals[rows], minlength=_BINS + 1
        ).cumsum()
        rest = len(rows) - counts
        gains = (
            (sums - sums[-1] * counts / len(rows)) ** 2
            * len(rows)
            / np.maximum(counts * rest, 1)
        )
        gains[np.minimum(counts, rest) < _MIN_LEAF_ROWS] = 0
        if gains.max() > best_gain:
            best_gain = gains.max()
            best = (feature, int(gains.argmax()))
    yield path, rows, best is None
    if best is not None:
        feature, cut = best
        for above in (False, True):
            side = rows[(bins[rows, feature] > cut) == above]
            condition = Condition(
                STATISTICS[feature], above, float(edges[feature][cut])
            )
            yield from _tree_paths(
                bins, edges, residuals, side, depth - 1, (*path, condition)
            )


def extract_rules(
    values: np.ndarray, labels: np.ndarray, trees: int, depth: int, seed: int
) -> list[Rule]:
    """The distinct paths in boosted trees, each grown on a random half of the rows."""
    levels = np.linspace(0, 1, _BINS + 2)[1:-1]
    edges = [np.unique(np.quantile(column, levels)) for column in values.T]
    bins = np.column_stack(
        [np.searchsorted(edge, column) for edge, column in zip(edges, values.T)]
    )
    random = np.random.default_rng(seed)
    predictions = np.full(len(labels), labels.mean())
    rules = set()
    for _ in range(trees):
        residuals = labels - predictions
        half = random.permutation(len(labels))[: (len(labels) + 1) // 2]
        for path, rows, is_leaf in _tree_paths(bins, edges, residuals, half, depth):
            rules.add(tuple(sorted(path)))
            if is_leaf:
                predictions[_matches_rule(path, values)] += 0.1 * residuals[rows].mean()
    return sorted(rules - {()}, key=lambda rule: (len(rule), rule))


def _matches_rule(rule: Rule, values: np.ndarray) -> np.ndarray:
    tests = (
        condition.holds(values[:, STATISTICS.index(condition.statistic)])
        for condition in rule
    )
    return reduce(operator.and_, tests, np.ones(len(values), bool))


def fit_lasso_logistic(
    features: np.ndarray, labels: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Minimise mean log loss plus ``penalty`` times the absolute weights, by coordinate descent.

    ``features`` has one boolean row per feature. Returns the intercept, which is not penalised, and the weights.
    """
    members = [np.flatnonzero(feature).astype(np.int32) for feature in features] + [
        np.arange(len(labels))
    ]
    penalties = [penalty * len(labels)] * len(features) + [0.0]
    weights = np.zeros(len(members))
    margins = np.zeros(len(labels))
    for sweep in range(200):
        largest_step = 0.0
        # Most sweeps visit only the weights in use; every tenth lets the others enter.
        for at in (
            reversed(range(len(members)))
            if sweep % 10 == 0
            else np.flatnonzero(weights)
        ):
            predicted = _sigmoid(margins[members[at]])
            curvature = (predicted * (1 - predicted)).sum() + 1
            target = weights[at] + (labels[members[at]] - predicted).sum() / curvature
            shrunk = math.copysign(
                max(abs(target) - penalties[at] / curvature, 0), target
            )
            step = min(max(shrunk - weights[at], -1), 1)
            weights[at] += step
            margins[members[at]] += step
            largest_step = max(largest_step, abs(step))
        if sweep % 10 == 0 and largest_step < 1e-3:
            break
    return float(weights[-1]), weights[:-1]


def fit(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    training_rows: int = 10_000,
    trees: int = 40,
    depth: int = 3,
    penalty: float = 0.002,
    seed: int = 42,
) -> RuleEnsemble:
    """Learn from at most ``training_rows`` labelled documents, chosen by a hash of their ids.

    Labels other than 0 and 1, null ids and labels without a document are ignored, and repeated rows count
    once. If the labels don't differ, there are no rules and every text gets their smoothed mean, which is
    0.5 without any.
    """
    if training_rows > MAX_TRAINING_ROWS:
        raise ValueError(
            f"the sample is broadcast and collected, so it may have {MAX_TRAINING_ROWS} rows at most"
        )
    known = labels.select(
        col(id_col).alias("id"), col(label_col).cast("double").alias("label")
    )
    known = known.filter(col("id").isNotNull() & col("label").isin(0, 1)).distinct()
    chosen = broadcast(bounded_sample(known, training_rows, struct("id", lit(seed))))
    texts = docs.select(col(id_col).alias("id"), col(text_col).alias("text")).join(
        chosen, "id"
    )
    rows = with_statistics(texts).select("id", "label", "statistics.*").distinct()
    sample = (
        rows.orderBy(xxhash64("id"), *rows.columns)
        .limit(training_rows)
        .drop("id")
        .toArrow()
    )

    targets = sample["label"].to_numpy()
    if len(np.unique(targets)) < 2:
        return RuleEnsemble(
            math.log((targets.sum() + 1) / (len(targets) - targets.sum() + 1)), {}
        )
    values = np.column_stack([sample[name].to_numpy() for name in STATISTICS])
    rules = extract_rules(values, targets, trees, depth, seed)
    intercept, weights = fit_lasso_logistic(
        [_matches_rule(rule, values) for rule in rules], targets, penalty
    )
    return RuleEnsemble(
        intercept,
        {rule: float(weight) for rule, weight in zip(rules, weights) if weight},
    )


def score(
    docs: DataFrame,
    model: RuleEnsemble,
    text_col: str = "text",
    out: str = "quality_score",
) -> DataFrame:
    """Add the probability that each whole text is of good quality, replacing any column of that name.

    A null text scores as an empty one. Every row stays, repeated ones too.
    """
    [statistics] = make_temp_column_names(docs, "statistics", besides=[out])
    measured = with_statistics(docs, text_col, statistics)
    return measured.withColumn(out, model.probability(col(statistics))).drop(statistics)
