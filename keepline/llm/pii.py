"""Weakly supervised PII detection and redaction, using only DataFrame operations.

Patterns generate candidate spans, and regex, gazetteer and context labelers vote on each. Spark aggregates the
candidates of the whole corpus by vote combination, and expectation-maximisation estimates each labeler's reliability
from this small table of counts. Words and contexts that often co-occur with predicted PII become two more labelers.
The combined labelers then provide the training labels for a logistic span classifier.

Inference is a single column expression over the text, so documents are neither joined nor shuffled.

See Ratner et al., "Data programming: creating large training sets, quickly" (2016), and Collins and Singer,
"Unsupervised models for named entity classification" (1999).
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_max,
    array_position,
    array_prepend,
    array_repeat,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    exists,
    exp,
    explode,
    flatten,
    get,
    greatest,
    inline_outer,
    left,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from keepline.functions.columns import index_in_values, stack
from keepline.llm import pii_labelers
from keepline.llm.pii_labelers import PII_KINDS, PATTERNS
from keepline.llm.tables import materialize_table

CONTEXT_CHARS = 40
SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint, base: boolean, score: double>>"

# Prior labeler accuracy and its weight as a pseudo-count of votes. Format and gazetteer matches often
# occur by chance, so those labelers get lower priors and can be outvoted by the others.
_PRIOR_RELIABILITY, _PRIOR_VOTES = 0.9, 20
_WEAK_LABELER_PRIORS = {
    "format": 0.75,
    "known_value": 0.8,
    "known_surname": 0.8,
    "learned_word": 0.7,
    "learned_context": 0.7,
}
_RELIABILITY_RANGE = (0.6, 0.99)
# Minimum support (distinct PII spans) and precision (PII share of occurrences) to add a word or context to a gazetteer.
_LEAST_EVIDENCE, _LEAST_SHARE = 3, 0.25


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic span classifier with its labeler reliabilities, learned gazetteers of hashed terms, and weights."""

    reliabilities: dict[str, float]
    gazetteers: dict[str, list[str]]
    weights: dict[str, float]

    def probability(self, candidate: Column) -> Column:
        """Return the probability that a candidate, with the fields from :func:`find_candidates`, is PII."""
        static_labelers = [
            name
            for name in self.reliabilities
            if name not in (*self.gazetteers, "unsupported")
        ]
        votes = _all_votes(candidate, static_labelers, self.gazetteers)
        features = {
            name: votes[name] if name in votes else candidate["shape"][name]
            for name in self.weights
        }
        return 1 / (
            1
            + exp(
                -sum(features[name] * weight for name, weight in self.weights.items())
            )
        )


def _all_votes(
    candidate: Column,
    static_labelers: Sequence[str],
    gazetteers: Mapping[str, Sequence[str]],
) -> dict[str, Column]:
    """Return the static and learned labelers' votes, plus an ``unsupported`` vote that is -1 if none is positive."""

    def gazetteer_vote(name: str) -> Column:
        in_gazetteer = exists(
            candidate["terms"][name],
            lambda term: index_in_values(term, gazetteers[name]).isNotNull(),
        )
        return in_gazetteer.cast("int")

    votes = {name: candidate["votes"][name] for name in static_labelers} | {
        name: gazetteer_vote(name) for name in gazetteers
    }
    return {
        **votes,
        "unsupported": when(greatest(*votes.values()) > 0, 0).otherwise(-1),
    }


def _struct(fields: Mapping[str, Column]) -> Column:
    return struct(*[value.alias(name) for name, value in fields.items()])


def _bind_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``expr`` once, however often ``func`` references it, even inside a higher-order function."""
    return get(transform(array(expr), lambda value: func(value)), 0)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute cumulative sums or maxima of non-negative numbers, doubling the window size at each step."""

    def scan_step(acc: Column, step: Column) -> Column:
        shifted = concat(array_repeat(lit(0), F.pow(2, step).cast("int")), acc)
        return zip_with(
            acc,
            F.slice(shifted, 1, size(acc)),
            lambda current, previous: combine(current, previous),
        )

    return aggregate(
        sequence(lit(0), length(F.bin(size(values))) - 1), values, scan_step
    )


def _find_pattern_matches(text: Column) -> Column:
    """Return all matches of all patterns, with their context and their code point and byte offsets."""
    prefilters = sorted({pattern.needs for pattern in PATTERNS})
    kinds, base_flags = (
        lit([getattr(pattern, name) for pattern in PATTERNS])
        for name in ("kind", "base")
    )

    def extract_values(prefilter_hits: Column) -> Column:
        extractions = [
            (
                prefilter_hits[prefilters.index(p.needs)],
                regexp_extract_all(text, lit(p.regex), 0),
            )
            for p in PATTERNS
        ]
        return array(
            *[
                when(passes_prefilter, values)
                for passes_prefilter, values in extractions
            ]
        )

    def locate_matches(values: Column, gaps: Column, pattern_index: Column) -> Column:
        def end_offsets(length_fn: Callable[[Column], Column]) -> Column:
            return _prefix_scan(
                transform(
                    values, lambda value, i: length_fn(get(gaps, i)) + length_fn(value)
                ),
                operator.add,
            )

        def build_match(end: Column, match_index: Column) -> Column:
            value = get(values, match_index)
            fields = {
                "kind": get(kinds, pattern_index),
                "base": get(base_flags, pattern_index),
                "value": value,
                "before": right(get(gaps, match_index), lit(CONTEXT_CHARS)),
                "after": left(get(gaps, match_index + 1), lit(CONTEXT_CHARS)),
                "start": end[0] - length(value),
                "end": end[0],
                "start_byte": end[1] - octet_length(value),
                "end_byte": end[1],
            }
            return _struct(fields)

        return transform(
            zip_with(
                end_offsets(length), end_offsets(octet_length), lambda a, b: array(a, b)
            ),
            build_match,
        )

    def matches_for_pattern(values: Column, pattern_index: Column) -> Column:
        split_text = coalesce(
            *[
                when(pattern_index == i, split(text, p.regex))
                for i, p in enumerate(PATTERNS)
            ]
        )
        return when(
            size(values) > 0,
            _bind_once(
                split_text, lambda gaps: locate_matches(values, gaps, pattern_index)
            ),
        )

    values_by_pattern = _bind_once(array(*map(text.rlike, prefilters)), extract_values)
    return flatten(array_compact(transform(values_by_pattern, matches_for_pattern)))


def _extract_candidates(text: Column) -> Column:
    """Return each ``match`` in the text with its ``base`` flag, ``votes``, ``shape`` and ``terms``."""

    def build_candidate(match: Column) -> Column:
        kind_features = {
            f"is_{kind}": (match["kind"] == kind).cast("int") for kind in PII_KINDS
        }
        fields = {
            "match": match,
            "base": match["base"] & match["well_formed"],
            "votes": _struct(pii_labelers.votes(match)),
            "shape": _struct(pii_labelers.shape_features(match) | kind_features),
            "terms": _struct(pii_labelers.terms(match)),
        }
        return _struct(fields)

    matches = transform(
        _find_pattern_matches(text),
        lambda match: match.withField("well_formed", pii_labelers.well_formed(match)),
    )
    return transform(matches, build_candidate)


def find_candidates(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Return the distinct candidate spans in the full texts, with their ``votes``, ``shape`` and hashed ``terms``.

    Null and empty texts yield no candidates. Spans are deduplicated by value and context, so that duplicates and
    boilerplate don't dominate training. The result contains no raw text.
    """
    # inline_outer stops the optimiser from inferring a filter that would search every text twice.
    candidates = docs.select(inline_outer(_extract_candidates(col(text_col)))).filter(
        col("match").isNotNull()
    )
    span_hash = xxhash64("match.before", "match.value", "match.after").alias("span")
    return materialize_table(
        candidates.select(span_hash, "votes", "shape", "terms").distinct()
    ).df


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _log_odds(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, priors: np.ndarray | float = 0.8
) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, by expectation-maximisation on count-weighted votes."""
    reliabilities = np.full(votes.shape[1], priors)
    for _ in range(200):
        posteriors = _sigmoid(votes @ _log_odds(reliabilities))[:, None]
        expected_correct = counts @ (
            (votes > 0) * posteriors + (votes < 0) * (1 - posteriors)
        )
        estimates = (expected_correct + priors * _PRIOR_VOTES) / (
            counts @ (votes != 0) + _PRIOR_VOTES
        )
        reliabilities = np.clip(estimates, *_RELIABILITY_RANGE)
    return reliabilities


def _fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    prior: np.ndarray,
) -> np.ndarray:
    """Fit a logistic regression to soft labels by Newton's method, with a ridge penalty centred on ``prior``."""
    weights = prior.copy()
    for _ in range(50):
        predicted = _sigmoid(features @ weights)
        gradient = (
            features.T @ (sample_weights * (predicted - targets)) + weights - prior
        )
        hessian = (
            features.T * (sample_weights * predicted * (1 - predicted))
        ) @ features + np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(np.abs(step).max(), 1)
    return weights


def _fit_span_classifier(
    candidates: DataFrame, gazetteers: dict[str, list[str]]
) -> SpanClassifier:
    """Estimate the labeler reliabilities, then fit the classifier to the resulting weak labels."""
    static_labelers, shape_names = (
        candidates.schema[name].dataType.names for name in ("votes", "shape")
    )
    votes = _all_votes(struct("votes", "terms"), static_labelers, gazetteers)
    features_df = candidates.select(
        *[vote.alias(name) for name, vote in votes.items()], "shape.*"
    )
    grouped_rows = np.array(
        sorted(features_df.groupBy(*features_df.columns).count().collect()), float
    ).reshape(-1, len(features_df.columns) + 1)
    features = grouped_rows[:, :-1]
    counts = grouped_rows[:, -1]

    priors = np.array(
        [_WEAK_LABELER_PRIORS.get(name, _PRIOR_RELIABILITY) for name in votes]
    )
    reliabilities = estimate_reliabilities(features[:, : len(votes)], counts, priors)
    label_weights = np.concatenate(
        [_log_odds(reliabilities), np.zeros(len(shape_names))]
    )
    # Train on the label model's hard labels, weighted by its confidence.
    soft_labels = _sigmoid(features @ label_weights)
    weights = _fit_logistic(
        features,
        soft_labels.round(),
        counts * np.abs(2 * soft_labels - 1),
        label_weights,
    )
    named_weights = dict(zip(features_df.columns, weights.tolist()))
    return SpanClassifier(
        dict(zip(votes, reliabilities.tolist())), gazetteers, named_weights
    )


def _learn_gazetteers(
    candidates: DataFrame, teacher: SpanClassifier, max_terms: int
) -> dict[str, list[str]]:
    """Return the terms that co-occur most with the teacher's PII spans, subject to minimum support and precision."""
    views = candidates.schema["terms"].dataType.names
    probability = teacher.probability(struct("votes", "shape", "terms"))
    terms_by_view = stack(
        view=map(lit, views), found=[col("terms")[view] for view in views]
    )
    occurrences = candidates.select(probability.alias("p"), terms_by_view).withColumn(
        "term", explode("found")
    )
    term_counts = occurrences.groupBy("view", "term").agg(
        count_if(col("p") > 0.5).alias("evidence"), count("*").alias("n")
    )
    eligible_terms = term_counts.filter(
        col("evidence") >= greatest(lit(_LEAST_EVIDENCE), _LEAST_SHARE * col("n"))
    )
    top_terms = eligible_terms.orderBy(desc("evidence"), "term").take(max_terms)
    return {view: [row.term for row in top_terms if row.view == view] for view in views}


def fit(candidates: DataFrame, gazetteer_size: int = 20_000) -> SpanClassifier:
    """Fit a span classifier from labeler votes, without ground truth. With no candidates, labelers keep their priors.

    The model stores at most ``gazetteer_size`` learned terms. Apart from those, only counts of distinct feature rows
    are collected. The kind, votes and three shape features allow under 250,000 such rows, regardless of corpus size.
    """
    return _fit_span_classifier(
        candidates,
        _learn_gazetteers(
            candidates, _fit_span_classifier(candidates, {}), gazetteer_size
        ),
    )


def _predict_spans(
    docs: DataFrame, classifier: SpanClassifier | None, threshold: float, text_col: str
) -> Column:
    """Return base spans and predicted spans not nested in another span, sorted by start offset.

    Each span's ``covered`` field is the maximum end byte offset of the preceding spans.
    """
    classifier = classifier or fit(find_candidates(docs, text_col))

    def score_candidate(candidate: Column) -> Column:
        match = candidate["match"]
        is_base = candidate["base"]
        sort_key = struct(match["start"], -match["end"], ~is_base)
        span_fields = {
            name: match[name]
            for name in ("kind", "start", "end", "start_byte", "end_byte")
        }
        return _struct(
            {
                "order": sort_key,
                **span_fields,
                "base": is_base,
                "score": classifier.probability(candidate),
            }
        )

    def drop_nested_spans(spans: Column) -> Column:
        previous_max_ends = F.slice(
            array_prepend(_prefix_scan(spans["end_byte"], greatest), 0), 1, size(spans)
        )
        with_coverage = zip_with(
            spans,
            previous_max_ends,
            lambda span, covered: span.withField("covered", covered),
        )
        return F.filter(
            with_coverage,
            lambda span: span["base"] | (span["end_byte"] > span["covered"]),
        )

    scored_spans = transform(_extract_candidates(col(text_col)), score_candidate)
    return _bind_once(
        sort_array(
            F.filter(scored_spans, lambda s: s["base"] | (s["score"] > threshold))
        ),
        drop_nested_spans,
    )


def detect_pii(
    docs: DataFrame,
    classifier: SpanClassifier | None = None,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Add a ``pii_spans`` column of type ``SPANS_SCHEMA``, sorted by kind in ``PII_KINDS`` order, then by start.

    Offsets are in code points, with an exclusive end. Well-formed emails, IP addresses, card numbers and
    international phone numbers are ``base`` spans and are always included. Other candidates are included if they
    score above ``threshold``. If no classifier is given, one is fitted on ``docs``. Null and empty texts have no
    spans. All rows are preserved, including duplicates, and an existing ``pii_spans`` column is replaced.
    """

    def with_kind_rank(span: Column) -> Column:
        output_span = _struct(
            {name: span[name] for name in ("kind", "start", "end", "base", "score")}
        )
        return _struct(
            {
                "rank": array_position(lit(list(PII_KINDS)), span["kind"]),
                "span": output_span,
            }
        )

    sorted_spans = sort_array(
        transform(_predict_spans(docs, classifier, threshold, text_col), with_kind_rank)
    )
    return docs.withColumn("pii_spans", sorted_spans["span"].cast(SPANS_SCHEMA))


def redact(
    docs: DataFrame,
    classifier: SpanClassifier | None = None,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Replace each span found by :func:`detect_pii` with a placeholder for its kind, such as ``[EMAIL]``.

    Nested spans are redacted with the enclosing span, and partially overlapping spans get one placeholder each.
    Texts without spans, including nulls, and all other columns and rows are unchanged.
    """

    # Slicing by byte offset takes constant time per span; slicing by character would rescan the text for each.
    def replace_spans(spans: Column, text_bytes: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return substring(text_bytes, start + 1, greatest(end - start, lit(0))).cast(
                "string"
            )

        def redact_segment(span: Column) -> Column:
            return concat(
                slice_text(span["covered"], span["start_byte"]),
                lit("["),
                upper(span["kind"]),
                lit("]"),
            )

        tail = slice_text(
            coalesce(array_max(spans["end_byte"]), lit(0)), length(text_bytes)
        )
        return concat(array_join(transform(spans, redact_segment), ""), tail)

    outer_spans = F.filter(
        _predict_spans(docs, classifier, threshold, text_col),
        lambda span: span["end_byte"] > span["covered"],
    )
    inputs = _struct({"cuts": outer_spans, "raw": col(text_col).cast("binary")})
    return docs.withColumn(
        text_col,
        _bind_once(inputs, lambda args: replace_spans(args["cuts"], args["raw"])),
    )
