from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from keepline.llm import divergence, tables
from keepline.session import create_local_dataframe
from tests.llm.support import EDGE_CASE_TEXTS, words

DOCUMENT_SCHEMA = "text string, lang string, source string"


def lopsided(own, other):
    return own // 1000 * (own > other)


def reference_audit(
    docs: list[tuple], min_documents: int, cost_fn, top_k: int
) -> tuple[set, set]:
    """Compute pairwise source distances and each group's most distinctive terms from a dense group-by-term table."""
    term_counts = defaultdict(Counter)
    doc_freqs_by_lang = defaultdict(Counter)
    for text, lang, source in docs:
        terms = re.findall(
            divergence.TERM_PATTERN, (text or "").encode().lower().decode()
        )
        term_counts[lang or "", source or ""].update(terms)
        doc_freqs_by_lang[lang or ""].update(set(terms))
    pairs, top_terms = set(), set()
    for lang, doc_freqs in doc_freqs_by_lang.items():
        vocabulary = [term for term, n in doc_freqs.items() if n >= min_documents]
        groups = {
            source: counts
            for (group_lang, source), counts in term_counts.items()
            if group_lang == lang
        }
        probs = {}
        for source, counts in {**groups, None: sum(groups.values(), Counter())}.items():
            denominator = sum(counts[term] + 5 for term in vocabulary)
            probs[source] = {
                term: 1 + 10**9 * (counts[term] + 5) // denominator
                for term in vocabulary
            }
        distances = defaultdict(list)
        for left, right in permutations(groups, 2):
            components = [0, 0, 0, 0]
            for term in vocabulary:
                components[
                    2 * (not groups[left][term]) + (not groups[right][term])
                ] += cost_fn(probs[left][term], probs[right][term])
            distances[left].append((-sum(components), right, *components))
        for source, counts in groups.items():
            for rank, (neg_distance, *rest) in enumerate(sorted(distances[source]), 1):
                pairs.add((lang, source, *rest, -neg_distance, rank))
            diffs = sorted(
                (probs[None][term] - probs[source][term], term)
                for term in vocabulary
                if counts[term]
            )
            top_terms |= {
                (lang, source, term, -diff, rank)
                for rank, (diff, term) in enumerate(diffs[:top_k], 1)
                if diff < 0
            }
    return pairs, top_terms


def run_audit(
    docs, min_documents: int, cost_fn, top_k: int, **options
) -> tuple[set, set]:
    counts = divergence.count_terms(docs, min_documents, **options)
    results = divergence.source_distances(
        counts, cost_fn
    ), divergence.distinctive_terms(counts, top_k)
    return tuple(set(map(tuple, result.collect())) for result in results)


@given(
    st.sets(st.integers(0, 300)),
    st.sets(st.integers(0, 300)) | st.just(set(range(5_000))),
)
def test_galloping_intersect_matches_numpy(values, other):
    values, other = (np.array(sorted(ids), np.int32) for ids in (values, other))
    for left, right in ((values, other), (other, values)):
        left_indices, right_indices = divergence.galloping_intersect(left, right)
        assert (
            left[left_indices].tolist()
            == right[right_indices].tolist()
            == np.intersect1d(values, other).tolist()
        )


@pytest.mark.parametrize(
    ("price", "block_terms", "broadcast_bytes"),
    [
        (
            divergence.absolute_difference,
            divergence.BLOCK_TERMS,
            tables.BROADCAST_BYTES,
        ),
        (lopsided, 7, 0),
    ],
)
def test_results_match_dense_reference(
    spark, monkeypatch, price, block_terms, broadcast_bytes
):
    monkeypatch.setattr(tables, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(8)
    vocabulary = [*words(rng, 80), "Éa", "éa", "ÉA", "語", "🙂", "￮"]
    docs = [
        (
            rng.choice(" ,7_").join(
                rng.choices(vocabulary[10 * source :], k=rng.randint(0, 9))
            ),
            lang,
            f"s{source}",
        )
        for lang in ("en", "fr", None)
        for source in rng.choices(range(5), [30, 9, 3, 1, 1], k=120)
    ]
    # Add edge-case and very long texts, groups without terms, identical sources that tie, and languages with no frequent terms or only one source.
    docs += [(text, "en", None) for text in EDGE_CASE_TEXTS] + [
        (f"{vocabulary[0].upper()} " * 200_000, "en", "long")
    ]
    docs += [
        (None, "en", "mute"),
        ("12", "en", "silent"),
        ("one", "rare", "a"),
        ("two", "rare", "b"),
    ]
    docs += [("語 🙂 ￮", "fr", tied_source) for tied_source in ("🙂", "￮")] * 3 + [
        ("same", "alone", "only")
    ] * 5
    docs_df = create_local_dataframe(spark, docs, DOCUMENT_SCHEMA).withColumns(
        dict.fromkeys(["term", "terms", "n", "count"], lit(1))
    )
    assert run_audit(docs_df, 4, price, 5, block_terms=block_terms) == reference_audit(
        docs, 4, price, 5
    )


def test_probabilities_stay_exact_beyond_64_bits(spark):
    count = 10**15 - 6
    total = 4 * 10**15 - 500
    vocab_size = 100
    smoothing = divergence.Smoothing()
    spark_result = (
        spark.range(1)
        .select(smoothing.column(lit(count), lit(total), lit(vocab_size)))
        .first()[0]
    )
    assert (
        spark_result
        == smoothing.values(np.array([count]), total, vocab_size)[0]
        == 250_000_000
    )


def test_handles_empty_input(spark):
    assert run_audit(
        create_local_dataframe(spark, [], DOCUMENT_SCHEMA),
        30,
        divergence.absolute_difference,
        50,
    ) == (set(), set())
