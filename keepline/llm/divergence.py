"""Measure vocabulary divergence between the sources of a corpus, within each language.

Each (language, source) group is stored as a sparse vector: sorted arrays of term ids and counts. One task per
unordered pair of groups and vocabulary block intersects the two id arrays with galloping search. It computes costs
in both directions, per term for those present in either group and in bulk for those absent from both. The work
therefore scales with the number of nonzero counts, and a dense group-by-term matrix is never built.

All arithmetic uses integers, so results are exact and reproducible on any cluster.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    posexplode_outer,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    translate,
    xxhash64,
)

from keepline.llm.tables import MaterializedTable, materialize_table
from keepline.llm.workers import limit_arrow_batch_size
from keepline.operators.skew import top_k

# Matches runs of ASCII letters and non-ASCII characters.
TERM_PATTERN = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
BLOCK_TERMS = 1 << 16
TERM_CATEGORIES = ("shared", "only_source", "only_other", "absent")
_LANES = 64
_PAIR_TASK_KEYS = (
    "lang",
    "vocabulary",
    "block",
    "first",
    "first_total",
    "second",
    "second_total",
)

# Maps term probabilities in two groups to an integer cost per term.
CostFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]


def absolute_difference(own: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Return the per-term L1 cost, which sums to twice the total variation distance."""
    return np.abs(own - other)


@dataclass(frozen=True)
class Smoothing:
    """Additive smoothing: ``probability = 1 + floor(scale * (count + prior) / (total + prior * vocabulary))``."""

    prior: int = 5
    scale: int = 10**9

    def column(self, count: Column, total: Column, vocab_size: Column) -> Column:
        """Compute the probability in Spark, using decimals because the product overflows 64 bits on a large corpus."""
        scaled = (count + self.prior).cast("decimal(19, 0)") * self.scale
        return call_function("div", scaled, total + self.prior * vocab_size) + 1

    def values(self, counts: np.ndarray, total: int, vocab_size: int) -> np.ndarray:
        """Compute probabilities for an array, using arbitrary-precision Python integers on the few distinct counts."""
        unique_counts, inverse = np.unique(counts, return_inverse=True)
        divisor = max(total + self.prior * vocab_size, 1)
        return np.array(
            [
                1 + self.scale * (n + self.prior) // divisor
                for n in unique_counts.tolist()
            ],
            np.int64,
        )[inverse]


@dataclass(frozen=True)
class TermCounts:
    """Term counts for a corpus, restricted to each language's vocabulary.

    ``groups`` has one row per ``lang`` and ``source``, with its ``total`` count, its index (``number``) among the
    language's ``sources``, and the language's ``lang_total`` and ``vocabulary`` size. ``terms`` has one row per group
    and ``term``, with its ``count``, ``lang_count``, ``block`` and ``term_id`` within that block.
    """

    groups: MaterializedTable
    terms: DataFrame


def count_terms(
    docs: DataFrame,
    min_documents: int = 30,
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
    block_terms: int = BLOCK_TERMS,
) -> TermCounts:
    """Count terms that appear in at least ``min_documents`` documents of a language, in one pass over the full texts.

    Only A-Z are lowercased. A null text, language or source is treated as an empty string, and groups without terms
    are retained. Duplicate rows count as separate documents, other columns are ignored, and empty input has no
    groups. Counts are partially aggregated before the shuffle, so a dominant source or term doesn't cause skew.
    """
    text, lang, source = (
        coalesce(col(c).cast("string"), lit(""))
        for c in (text_col, lang_col, source_col)
    )
    lowercased = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    terms = regexp_extract_all(lowercased, lit(TERM_PATTERN), 0)
    tokenized = docs.select(
        lang.alias("lang"), source.alias("source"), terms.alias("terms")
    )
    # Emit all of a document's terms for term frequency, then its distinct terms for document frequency.
    term_entries = posexplode_outer(concat("terms", array_distinct("terms"))).alias(
        "place", "term"
    )
    exploded = tokenized.withColumn("n", size("terms")).select(
        "lang", "source", "n", term_entries
    )
    counts = materialize_table(
        exploded.groupBy("lang", "source", "term").agg(
            count_if(col("place") < col("n")).alias("count"),
            count_if(col("place") >= col("n")).alias("documents"),
        )
    ).df

    vocab, vocab_sizes = _build_vocabulary(counts, min_documents, block_terms)
    term_bytes = 64 + (vocab.measures["bytes"] or 0) / max(vocab.rows, 1)
    in_vocab = materialize_table(
        counts.drop("documents").join(
            vocab.for_join(row_bytes=term_bytes), ["lang", "term"]
        )
    ).df
    zero_counts = counts.select("lang", "source", lit(0).alias("count"))
    totals = (
        in_vocab.select(*zero_counts.columns)
        .union(zero_counts)
        .groupBy("lang", "source")
        .agg(F.sum("count").alias("total"))
    )
    lang_window = Window.partitionBy("lang")
    groups = totals.join(vocab_sizes.for_join(), "lang", "left").withColumns(
        {
            "vocabulary": coalesce("vocabulary", lit(0)),
            "lang_total": F.sum("total").over(lang_window),
            "sources": F.count("*").over(lang_window).cast("int"),
            "number": row_number().over(lang_window.orderBy("source")),
        }
    )
    return TermCounts(materialize_table(groups), in_vocab)


def _build_vocabulary(
    counts: DataFrame, min_documents: int, block_terms: int
) -> tuple[MaterializedTable, MaterializedTable]:
    """Return the vocabulary, with ids assigned within blocks of about ``block_terms``, and its size per language."""
    term_totals = counts.filter(col("term").isNotNull()).groupBy("lang", "term")
    term_totals = term_totals.agg(
        F.sum("count").alias("lang_count"), F.sum("documents").alias("documents")
    )
    frequent_terms = materialize_table(
        term_totals.filter(col("documents") >= min_documents).drop("documents")
    ).df
    vocab_sizes = materialize_table(
        frequent_terms.groupBy("lang").agg(F.count("*").alias("vocabulary"))
    )
    block = pmod(xxhash64("term"), ceil(col("vocabulary") / block_terms))
    with_blocks = (
        frequent_terms.join(vocab_sizes.for_join(), "lang")
        .withColumn("block", block)
        .drop("vocabulary")
    )
    # Ids need not be consecutive, so hash buckets can number a block in parallel, each using one remainder mod _LANES.
    bucket = pmod(F.hash("term"), lit(_LANES))
    row_num = row_number().over(
        Window.partitionBy("lang", "block", bucket).orderBy("term")
    )
    with_ids = with_blocks.withColumn("term_id", row_num * _LANES + bucket)
    return materialize_table(with_ids, bytes=F.sum(octet_length("term"))), vocab_sizes


def galloping_intersect(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the common ids in each of two ascending arrays.

    Each search starts from the result for an earlier id, doubles its stride until it overshoots, and then bisects.
    To vectorize the searches, each pass handles the ids midway between those already located. This takes
    O(m log(n / m)) comparisons for m ids among n, the same as sequential galloping search.
    """
    if len(left) > len(right):
        return galloping_intersect(right, left)[::-1]
    padded = np.append(right.astype(np.int64), np.iinfo(np.int64).max)
    # For the n-th id in left (1-based), the last index in right known to hold a smaller id.
    lower_bounds = np.full(len(left) + 1, -1)
    for gap in (1 << power for power in reversed(range(len(left).bit_length()))):
        batch = np.arange(gap, len(left) + 1, 2 * gap)
        low = lower_bounds[batch - gap]
        targets = left[batch - 1]
        stride = np.ones(len(batch), np.int64)
        active = np.arange(len(batch))
        while len(
            active := active[
                padded.take(low[active] + stride[active], mode="clip") < targets[active]
            ]
        ):
            low[active] += stride[active]
            stride[active] *= 2
        active = np.arange(len(batch))
        while len(active := active[stride[active] > 1]):
            stride[active] //= 2
            low[active] += stride[active] * (
                padded.take(low[active] + stride[active], mode="clip") < targets[active]
            )
        lower_bounds[batch] = low
    matches = np.flatnonzero(padded[lower_bounds[1:] + 1] == left)
    return matches, lower_bounds[matches + 1] + 1


@dataclass(frozen=True)
class _TermDistribution:
    """A group's sparse distribution in a pair task: term ids, probabilities, and the probability of an absent term."""

    ids: np.ndarray
    present: np.ndarray
    lacking: np.ndarray

    @classmethod
    def of(
        cls, table: pa.Table, total: int, vocab_size: int, smoothing: Smoothing
    ) -> _TermDistribution:
        ids, counts = (
            table[name].combine_chunks().flatten().to_numpy()
            for name in ("ids", "counts")
        )
        probabilities = smoothing.values(np.append(counts, 0), total, vocab_size)
        return cls(ids, probabilities[:-1], probabilities[-1:])


def _costs_by_category(
    own: _TermDistribution,
    other: _TermDistribution,
    own_idx: np.ndarray,
    other_idx: np.ndarray,
    num_absent: int,
    cost_fn: CostFunction,
) -> list[int]:
    """Return the cost from ``own`` to ``other`` for each of ``TERM_CATEGORIES``, given the shared terms' indices."""
    return [
        int(cost_fn(own.present[own_idx], other.present[other_idx]).sum()),
        int(cost_fn(np.delete(own.present, own_idx), other.lacking).sum()),
        int(cost_fn(own.lacking, np.delete(other.present, other_idx)).sum()),
        int(cost_fn(own.lacking, other.lacking)[0]) * num_absent,
    ]


def _build_pair_tasks(counts: TermCounts) -> tuple[DataFrame, DataFrame]:
    """Replicate each group's arrays once per pair it belongs to, returning the ``first`` and ``second`` sides."""
    entries = counts.terms.select(
        "lang", "source", "block", struct("term_id", "count").alias("entry")
    )
    # Include every group in block 0, so that even two groups without terms are paired.
    first_blocks = counts.groups.df.select("lang", "source", lit(0).alias("block"))
    blocks = entries.unionByName(first_blocks, allowMissingColumns=True).groupBy(
        "lang", "source", "block"
    )
    sorted_entries = sort_array(collect_list("entry"))
    arrays = blocks.agg(
        sorted_entries["term_id"].alias("ids"), sorted_entries["count"].alias("counts")
    )

    groups = counts.groups.for_join(row_bytes=256).withColumn(
        "own", struct("source", "total")
    )
    partners = groups.select(
        "lang", col("number").alias("partner"), col("own").alias("other")
    )
    arrays = materialize_table(arrays.join(groups, ["lang", "source"])).df

    def replicate(low: Column, high: Column, first: str, second: str) -> DataFrame:
        replicated = arrays.filter(low <= high).withColumn(
            "partner", explode(sequence(low, high))
        )
        pair_cols = [
            col(f"{side}.{field}")
            for side in (first, second)
            for field in ("source", "total")
        ]
        paired = replicated.join(partners, ["lang", "partner"])
        return paired.select(
            "lang", "vocabulary", "block", *pair_cols, "ids", "counts"
        ).toDF(*_PAIR_TASK_KEYS, "ids", "counts")

    index = col("number")
    return replicate(index + 1, col("sources"), "own", "other"), replicate(
        lit(1), index - 1, "other", "own"
    )


def source_distances(
    counts: TermCounts,
    cost_fn: CostFunction = absolute_difference,
    smoothing: Smoothing = Smoothing(),
) -> DataFrame:
    """Compute the ``distance`` per ``lang``, ``source`` and ``other`` source: the total cost over the vocabulary.

    The distance is also broken down by term category: ``shared``, ``only_source``, ``only_other`` and ``absent``
    from both. ``cost_fn`` need not be symmetric. ``rank`` orders each source's pairs by descending distance, breaking
    ties in UTF-8 order. All distances are 0 if the vocabulary is empty, and a language with one source has no rows.
    """

    def compute_pair_costs(
        key: tuple[pa.Scalar, ...], left_table: pa.Table, right_table: pa.Table
    ) -> pa.Table:
        lang, vocab_size, block, left_name, left_total, right_name, right_total = (
            field.as_py() for field in key
        )
        left = _TermDistribution.of(left_table, left_total, vocab_size, smoothing)
        right = _TermDistribution.of(right_table, right_total, vocab_size, smoothing)
        left_idx, right_idx = galloping_intersect(left.ids, right.ids)
        # Block 0 starts from the vocabulary size and each block subtracts its terms, so empty blocks need no task.
        num_absent = (vocab_size if block == 0 else 0) - (
            len(left.ids) + len(right.ids) - len(left_idx)
        )
        forward = [
            lang,
            left_name,
            right_name,
            *_costs_by_category(left, right, left_idx, right_idx, num_absent, cost_fn),
        ]
        reverse = [
            lang,
            right_name,
            left_name,
            *_costs_by_category(right, left, right_idx, left_idx, num_absent, cost_fn),
        ]
        return pa.table(
            dict(
                zip(
                    ("lang", "source", "other", *TERM_CATEGORIES), zip(forward, reverse)
                )
            )
        )

    limit_arrow_batch_size(counts.terms.sparkSession)
    left_grouped, right_grouped = (
        side.groupBy(*_PAIR_TASK_KEYS) for side in _build_pair_tasks(counts)
    )
    schema = "lang string, source string, other string, " + ", ".join(
        f"{c} long" for c in TERM_CATEGORIES
    )
    block_costs = left_grouped.cogroup(right_grouped).applyInArrow(
        compute_pair_costs, schema
    )
    pair_costs = block_costs.groupBy("lang", "source", "other").agg(
        *[F.sum(c).alias(c) for c in TERM_CATEGORIES]
    )
    rank_window = Window.partitionBy("lang", "source").orderBy(
        desc("distance"), "other"
    )
    return pair_costs.withColumn("distance", sum(map(col, TERM_CATEGORIES))).withColumn(
        "rank", row_number().over(rank_window)
    )


def distinctive_terms(
    counts: TermCounts, k: int = 50, smoothing: Smoothing = Smoothing()
) -> DataFrame:
    """Return each group's top ``k`` terms by ``excess``: the group probability minus the language-wide probability.

    Only terms present in the group with a positive excess are included. ``rank`` breaks ties in UTF-8 order.
    """
    terms = counts.terms.join(counts.groups.for_join(row_bytes=256), ["lang", "source"])
    group_prob = smoothing.column(col("count"), col("total"), col("vocabulary"))
    lang_prob = smoothing.column(
        col("lang_count"), col("lang_total"), col("vocabulary")
    )
    excess = terms.select(
        "lang", "source", "term", (group_prob - lang_prob).alias("excess")
    ).filter(col("excess") > 0)
    return top_k(excess, ["lang", "source"], [desc("excess"), col("term")], k, "rank")
