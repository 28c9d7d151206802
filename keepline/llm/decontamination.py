"""Detect benchmark contamination in training text with spaced seeds, using only DataFrame operations.

A seed is the hash of the words that a mask selects from a short window; positions where the mask is 0 are
ignored. Benchmark seeds are joined to corpus seeds, and the two texts are compared word by word around each
hit. The masks are validated to be lossless: for any placement of the allowed substitutions, at least one mask
avoids them all. The result is therefore identical to a brute-force comparison of all window pairs.

See Ma, Tromp and Li, "PatternHunter: faster and more sensitive homology search" (2002).
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    explode_outer,
    floor,
    get,
    greatest,
    inline_outer,
    least,
    lit,
    lower,
    monotonically_increasing_id,
    pmod,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from keepline.llm.bloom import build_bloom_filter
from keepline.llm.tables import (
    MaterializedTable,
    join_by_row_key,
    row_key,
    materialize_table,
)

TILE_SEEDS = 64

_SEED_BYTES = 48
_WORD_CHARS = r"\p{L}\p{M}\p{N}"
# Unicode blocks of scripts written without spaces between words: Thai and Lao, Myanmar, Khmer, kana and Han.
_UNSPACED = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"
# Listing a-z first doesn't change the matches, but lets the most common characters skip the other checks.
_WORD = f"[a-z[{_WORD_CHARS}&&[^{_UNSPACED}]]]+|[{_WORD_CHARS}]"


@dataclass(frozen=True)
class OverlapConfig:
    """A text overlaps an item if ``window`` consecutive words of each differ in at most ``substitutions`` positions.

    Shorter items must match in full, with at most the same substitution rate. Every item with at least one word is
    checked; raise ``min_words`` to avoid false positives from items such as "Yes". Words are lowercased runs of
    letters, marks and digits; in scripts without spaces, each character is a word.
    """

    window: int = 13
    substitutions: int = 2
    min_words: int = 1
    masks: tuple[str, ...] = ("1011111", "1110001101")

    def __post_init__(self) -> None:
        mask_placements = [
            {start + offset for offset, bit in enumerate(mask) if bit == "1"}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(
                positions.isdisjoint(substituted) for positions in mask_placements
            ):
                raise ValueError(
                    f"the masks miss a window with substitutions at {substituted}"
                )

    def masks_for(self, words: int) -> tuple[str, ...]:
        """Return the masks for an item of length ``words``. Short items use the longest run guaranteed to match."""
        if words >= self.window:
            return self.masks
        return ("1" * (words // (words * self.substitutions // self.window + 1)),)


def _hash_words(text_col: str) -> Column:
    """Tokenize the text and hash each lowercased word."""
    # Lowercasing word by word lets Spark take its fast path for every word that is plain ASCII.
    words = regexp_extract_all(coalesce(col(text_col), lit("")), lit(_WORD), 0)
    return transform(words, lambda word: xxhash64(lower(word)))


def _explode_seeds(
    texts: DataFrame, name: str, masks: Mapping[str, Column]
) -> DataFrame:
    """Return one ``seed`` row per position (``place``) in ``words`` and per applicable mask that fits there."""
    # The outer explode variants stop the optimiser from inferring a filter that would tokenize every text twice.
    exploded = texts.select(
        name, "words", posexplode_outer("words").alias("place", "word")
    )
    pos = col("place")

    def hash_seed(mask_id: int, mask: str) -> Column:
        selected = [
            get("words", pos + offset) for offset, bit in enumerate(mask) if bit == "1"
        ]
        return when(
            masks[mask] & (pos + len(mask) <= size("words")),
            xxhash64(lit(mask_id), *selected),
        )

    seeds = array(*[hash_seed(mask_id, mask) for mask_id, mask in enumerate(masks)])
    return exploded.select(name, "place", explode_outer(seeds).alias("seed")).filter(
        col("seed").isNotNull()
    )


def _prepare_benchmark_items(
    benchmark: DataFrame, config: OverlapConfig, id_col: str, text_col: str
) -> MaterializedTable:
    """Drop items shorter than ``min_words`` and deduplicate by word sequence, keeping the smallest id."""
    items = benchmark.select(
        col(id_col).cast("long").alias("item_id"), _hash_words(text_col).alias("words")
    )
    deduped = (
        items.filter(size("words") >= config.min_words)
        .groupBy("words")
        .agg(F.min("item_id").alias("item_id"))
    )
    numbered = deduped.withColumn("item", monotonically_increasing_id())
    return materialize_table(
        numbered, words=F.sum(size("words")), windows=collect_set(_window_size(config))
    )


def _window_size(config: OverlapConfig) -> Column:
    """Return the number of an item's ``words`` that a text must overlap."""
    return least(size("words"), lit(config.window))


def _join_seeds(text_seeds: DataFrame, item_seeds: MaterializedTable) -> DataFrame:
    """Join corpus seeds to benchmark seeds.

    If the join needs a shuffle, seeds shared by many items (e.g. from a common instruction) are salted: their
    occurrences are split into tiles of about ``TILE_SEEDS``, and the corpus seed is replicated to each tile. This
    bounds the work per shuffled row, so adaptive query execution, which detects skew by byte size, can also split a
    seed shared by many documents.
    """
    if item_seeds.is_small(_SEED_BYTES):
        return text_seeds.join(item_seeds.for_join(row_bytes=_SEED_BYTES), "seed")
    if might_contain := build_bloom_filter(
        item_seeds.df.select("seed"), item_seeds.rows
    ):
        text_seeds = text_seeds.filter(might_contain(col("seed")))
    tile_counts = item_seeds.df.groupBy("seed").agg(
        ceil(count("*") / TILE_SEEDS).alias("tiles")
    )
    hot_seeds = materialize_table(tile_counts.filter(col("tiles") > 1))
    num_tiles = coalesce("tiles", lit(1))

    def add_salt(seeds: DataFrame, salt: Column) -> DataFrame:
        return (
            seeds.join(hot_seeds.for_join(row_bytes=_SEED_BYTES), "seed", "left")
            .withColumn("tile", salt)
            .drop("tiles")
        )

    salted = add_salt(item_seeds.df, pmod(xxhash64("item", "item_place"), num_tiles))
    return add_salt(text_seeds, explode(sequence(lit(0), num_tiles - 1))).join(
        salted.hint("merge"), ["seed", "tile"]
    )


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Return one row for each alignment in which a document overlaps a benchmark item.

    Each row has the document's row ``key``, the ``item_id``, the span from the first to the last overlapping
    window (zero-based word offsets ``doc_start`` and ``item_start``, and length ``span_words``), and the number of
    ``matched_words`` in that span. Items with the same words are deduplicated, keeping the smallest id. Null and
    empty texts never match, duplicate rows are reported once, and other columns are ignored.

    Benchmark seeds are broadcast if small enough. Otherwise, for up to 33 million seeds, a Bloom filter prefilters
    the corpus seeds so that few non-matching ones are shuffled.
    """
    items = _prepare_benchmark_items(benchmark, config, item_id_col, item_text_col)
    # The corpus is hashed with a short mask only if some item needs it.
    windows_by_mask: dict[str, list[int]] = {}
    for window in sorted({config.window, *items.measures["windows"]}):
        for mask in config.masks_for(window):
            windows_by_mask.setdefault(mask, []).append(window)
    mask_filters = {
        mask: _window_size(config).isin(windows)
        for mask, windows in windows_by_mask.items()
    }
    item_seeds = materialize_table(
        _explode_seeds(items.df, "item", mask_filters).withColumnRenamed(
            "place", "item_place"
        )
    )
    texts = docs.select(col(id_col).alias("id"), col(text_col).alias("text"))

    def tokenize(df: DataFrame, *extra_cols: str) -> DataFrame:
        return df.select(
            row_key("id", "text").alias("key"),
            _hash_words("text").alias("words"),
            *extra_cols,
        )

    hits = _join_seeds(
        _explode_seeds(tokenize(texts), "key", dict.fromkeys(mask_filters, lit(True))),
        item_seeds,
    )
    shift = (col("place") - col("item_place")).alias("shift")
    aligned = hits.groupBy("key", "item", shift)
    aligned = aligned.agg(
        F.min("item_place").alias("first"), F.max("item_place").alias("last")
    )
    by_doc = aligned.groupBy("key").agg(
        collect_list(struct("item", "shift", "first", "last")).alias("alignments")
    )
    candidate_docs = materialize_table(by_doc, alignments=F.sum(size("alignments")))

    # Re-tokenize only the documents with hits, and keep only the words around those hits.
    row_bytes = 64 + 48 * (candidate_docs.measures["alignments"] or 0) / max(
        candidate_docs.rows, 1
    )
    candidates = tokenize(
        join_by_row_key(texts, candidate_docs, "id", "text", "inner", row_bytes),
        "alignments",
    )
    candidates = candidates.select("key", "words", inline_outer("alignments"))
    start = greatest(col("first") - config.window, -col("shift"), lit(0))
    length = col("last") + config.window - start
    context_words = F.slice("words", start + col("shift") + 1, length)
    candidates = candidates.select(
        "key", "item", "shift", start.alias("start"), context_words.alias("nearby")
    )
    item_bytes = 64 + 8 * (items.measures["words"] or 0) / max(items.rows, 1)
    return _verify_alignments(
        candidates.join(items.for_join(row_bytes=item_bytes), "item"), config
    )


def _verify_alignments(candidates: DataFrame, config: OverlapConfig) -> DataFrame:
    """Compare the document's ``nearby`` words with the item's ``words`` from ``start``, using a sliding window."""
    length = least(size("nearby"), size("words") - col("start"))
    match_flags = zip_with(
        F.slice("nearby", 1, length),
        F.slice("words", col("start") + 1, length),
        lambda a, b: (a == b).cast("int"),
    )
    window = _window_size(config)
    min_matches = window - floor(window * config.substitutions / config.window)
    compared = candidates.withColumns(
        {"same": match_flags, "window": window, "needed": min_matches}
    )

    def count_matches(offset: Column, words: Column) -> Column:
        return aggregate(
            F.slice("same", offset + 1, words), lit(0), lambda acc, x: acc + x
        )

    def is_overlap(offset: Column) -> Column:
        return (offset + col("window") <= size("same")) & (
            count_matches(offset, col("window")) >= col("needed")
        )

    starts = F.filter(sequence(lit(0), size("same") - 1), is_overlap)
    verified = compared.withColumn("starts", starts).filter(size("starts") > 0)
    span_start = array_min("starts")
    span_length = array_max("starts") + col("window") - span_start
    return verified.select(
        "key",
        "item_id",
        (col("start") + span_start + col("shift")).alias("doc_start"),
        (col("start") + span_start).alias("item_start"),
        span_length.alias("span_words"),
        count_matches(span_start, span_length).alias("matched_words"),
    )


def flag_contaminated(
    docs: DataFrame, overlaps: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Annotate every row with a summary of its :func:`find_overlaps` results, replacing columns of the same names.

    Adds ``contaminated``, ``n_items`` (the number of overlapping items), ``item_id`` (the item with the most matched
    words; smallest id on a tie, null if clean) and that item's ``matched_words``.
    """
    best_match = F.min(struct((-col("matched_words")).alias("rank"), "item_id"))
    summary = overlaps.groupBy("key").agg(
        count_distinct(struct("item_id")).alias("n_items"),
        best_match["item_id"].alias("item_id"),
        F.max("matched_words").cast("long").alias("matched_words"),
    )
    flagged = join_by_row_key(
        docs, materialize_table(summary), id_col, text_col, "left"
    )
    counts = {name: coalesce(name, lit(0)) for name in ("n_items", "matched_words")}
    return flagged.withColumns({"contaminated": col("n_items").isNotNull(), **counts})


def drop_contaminated(
    docs: DataFrame, overlaps: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Drop the rows for which :func:`find_overlaps` reported an overlap, preserving all columns."""
    return join_by_row_key(
        docs,
        materialize_table(overlaps.select("key").distinct()),
        id_col,
        text_col,
        "left_anti",
    )
