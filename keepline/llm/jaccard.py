"""Exact Jaccard similarity join on word shingles, with size-aware candidate generation.

1. Group documents with identical shingle sets into equivalence classes. Prune classes that have too many
   exclusive shingles to reach the threshold with any other class.
2. Sort each remaining set by ascending shingle frequency. Any two similar sets then share at least two
   shingles in their short prefixes (prefix filtering).
3. Small ("light") sets enumerate the two-shingle subsets of their prefix and join on those. Large ("heavy")
   sets scan the posting lists of their prefix shingles and count matches. A cost model picks the size cutoff.
4. Verify candidates against the full sets, applying a bitmap filter first if there are many candidates.

Clustering does not need every similar pair. Each long posting list is first compared against a single pivot,
and after that only cross-group pairs are generated, so a large group of near-duplicates takes linear work.

See Deng, Tao and Li, "Overlap set similarity joins with theoretical guarantees" (2018). Shingles are
compared by hash, using at least 57 bits.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import accumulate, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    avg,
    bit_count,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    mode,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    sort_array,
    struct,
    when,
    xxhash64,
)

from keepline.llm.components import connected_components
from keepline.llm.shingles import (
    BITMAP_WORDS,
    SHINGLE_SET_SCHEMA,
    count_exclusive_shingles,
    describe_sets,
    parity_bitmaps,
)
from keepline.llm.tables import (
    MaterializedTable,
    join_by_row_key,
    row_key,
    materialize_table,
)
from keepline.llm.workers import make_arrow_udf

SUBSET_SIZE = 2
# Shingles in fewer sets than this share the lowest frequency class, which keeps the frequency table small.
FREQUENT_SHINGLE_THRESHOLD = 8
# With pivots, a set is compared with at most about this many entries of a posting list, regardless of its length.
_SCAN_DEPTH = 8
# Larger sets have too many subsets for the cost model to consider treating them as light.
_MAX_LIGHT_SIZE = 1_000
_FREQUENCY_CLASS_SHIFT = 57
# Skew handling: entries per tile of a long posting list, and candidate pairs per salt value of a hot key.
_ENTRIES_PER_TILE = 256
_PAIRS_PER_SALT = 10_000
# Building bitmaps takes a pass over all sets, which only pays off above this many candidates per set.
_BITMAP_FILTER_THRESHOLD = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Two documents match if the Jaccard similarity of their ``width``-word shingle sets is at least ``percent``.

    ``light_size`` is the maximum set size for subset enumeration. It never affects the result, and by
    default the cost model chooses it.
    """

    width: int = 5
    percent: int = 75
    light_size: int | None = None

    def __post_init__(self) -> None:
        if self.width < 1 or not 50 < self.percent <= 100:
            raise ValueError(
                "width must be positive, and percent above 50 and at most 100"
            )

    def reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Return whether sets of these sizes meet the similarity threshold when they share ``overlap`` shingles."""
        return (
            overlap.cast("long") * (100 + self.percent)
            >= (size.cast("long") + other_size) * self.percent
        )

    def spare(self, size: Column) -> Column:
        """Return the maximum number of a set's shingles that can be missing from a matching set."""
        return (size.cast("long") * (100 - self.percent) / 100).cast("int")


@dataclass(frozen=True)
class _Corpus:
    """``members`` holds each row's key, digest and set size. ``sets`` holds the unpruned classes with sorted shingles."""

    members: MaterializedTable
    sets: MaterializedTable


def _prepare_corpus(
    docs: DataFrame, similarity: SimilarityConfig, id_col: str, text_col: str
) -> _Corpus:
    def compute_shingle_sets(df: DataFrame, with_shingles: bool) -> DataFrame:
        describe = partial(
            describe_sets, width=similarity.width, with_shingles=with_shingles
        )
        set_struct = make_arrow_udf(docs.sparkSession, describe, SHINGLE_SET_SCHEMA)(
            "text"
        )
        return df.select(
            row_key("id", "text").alias("key"), set_struct.alias("set")
        ).select("key", "set.*")

    texts = docs.select(col(id_col).alias("id"), col(text_col).alias("text"))
    members = materialize_table(
        compute_shingle_sets(texts, False).drop("shingles"), shingles=F.sum("n")
    )

    # Counting 1.5x the allowed fraction of missing shingles is enough to prune sets that are mostly exclusive.
    sample_fraction = 1.5 * (100 - similarity.percent) / 100
    exclusive_counts = count_exclusive_shingles(
        texts.select("text"),
        similarity.width,
        sample_fraction,
        members.measures["shingles"] or 0,
    )
    set_sizes = members.df.filter(col("n") >= SUBSET_SIZE).select(
        col("digest.high").alias("owner"), "key", "n"
    )
    classes = set_sizes.unionByName(exclusive_counts, allowMissingColumns=True).groupBy(
        "owner"
    )
    classes = classes.agg(
        F.min("key").alias("key"),
        F.max("n").alias("n"),
        F.sum("private").alias("private"),
    )
    candidate_keys = materialize_table(
        classes.filter(
            coalesce("private", lit(0)) <= similarity.spare(col("n"))
        ).select("key")
    )

    candidate_texts = join_by_row_key(texts, candidate_keys, "id", "text", "left_semi")
    sets = (
        compute_shingle_sets(candidate_texts, True)
        .drop("key")
        .dropDuplicates(["digest"])
    )
    return _Corpus(
        members,
        _sort_shingles_by_frequency(
            materialize_table(
                sets.withColumn("set_id", monotonically_increasing_id())
            ).df
        ),
    )


def _sort_shingles_by_frequency(sets: DataFrame) -> MaterializedTable:
    """Sort every set in the same global order by encoding a frequency class in the high bits of each shingle."""
    postings = sets.select("set_id", "digest", explode("shingles").alias("shingle"))
    counts = (
        postings.groupBy("shingle")
        .count()
        .filter(col("count") >= FREQUENT_SHINGLE_THRESHOLD)
    )
    frequent_shingles = materialize_table(
        counts.select("shingle", floor(log2("count")).alias("frequency"))
    )
    frequency = coalesce("frequency", lit(0)).cast("long")
    sort_key = shiftleft(frequency, _FREQUENCY_CLASS_SHIFT) + col("shingle").bitwiseAND(
        (1 << _FREQUENCY_CLASS_SHIFT) - 1
    )
    grouped = postings.join(
        frequent_shingles.for_join(row_bytes=32), "shingle", "left"
    ).groupBy("set_id", "digest")
    sorted_sets = grouped.agg(
        sort_array(collect_list(sort_key)).alias("shingles"),
        avg(frequency).alias("common"),
    )
    return materialize_table(sorted_sets.withColumn("n", F.size("shingles")))


def _shared_prefixes(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return postings for shingles that occur in more than one prefix, with their posting list length.

    ``reach`` is the upper bound on overlap with another set, given that this is one of their first shared shingles.
    """
    prefix = F.slice("shingles", 1, similarity.spare(col("n")) + SUBSET_SIZE)
    postings = sets.select(
        "set_id", "n", "common", posexplode(prefix).alias("place", "signature")
    )
    postings = postings.withColumn(
        "reach", least(col("n") - col("place") + SUBSET_SIZE - 1, col("n"))
    )
    list_lengths = materialize_table(
        postings.groupBy("signature").count().filter(col("count") > 1)
    )
    return materialize_table(
        postings.drop("place").join(list_lengths.for_join(row_bytes=32), "signature")
    ).df


def choose_light_size(prefixes: DataFrame) -> int:
    """Return the size cutoff between subset enumeration and posting list scans that minimizes estimated cost."""
    small_sets = prefixes.filter(col("n") <= _MAX_LIGHT_SIZE).groupBy("set_id", "n")
    set_stats = small_sets.agg(
        F.count("*").alias("shared"),
        F.sum(least("count", lit(_SCAN_DEPTH))).alias("scanned"),
    )
    savings = F.sum(col("scanned") - col("shared") * (col("shared") - 1) / 2)
    savings_by_size = sorted(set_stats.groupBy("n").agg(savings).collect())
    cumulative_savings = zip(
        accumulate(saving for _, saving in savings_by_size),
        (size for size, _ in savings_by_size),
    )
    return max([(0, 0), *cumulative_savings])[1]


def _build_inverted_index(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build posting list entries keyed by ``signature``: a single shingle or a subset of ``hits`` shingles.

    In each pair, the larger set is the probe side (``probes``) and the smaller set is the index side
    (``indexed``), which requires a higher overlap bound.
    """
    prefixes = _shared_prefixes(sets, similarity)
    light_size = (
        choose_light_size(prefixes)
        if similarity.light_size is None
        else similarity.light_size
    )
    columns = ["signature", "set_id", "n", "common", "reach"]
    is_heavy = col("n") > light_size

    # Keep light sets in the single-shingle posting lists only if they are large enough to match a heavy set.
    scan_postings = prefixes.filter(
        col("n").cast("long") * 100 >= similarity.percent * (light_size + 1)
    )
    shingle_entries = scan_postings.select(
        *columns, lit(1).alias("hits"), is_heavy.alias("probes")
    )

    light_sets = prefixes.filter(~is_heavy).groupBy("set_id", "n", "common")
    light_sets = light_sets.agg(
        sort_array(collect_list(struct("signature", "reach"))).alias("prefix")
    )
    exploded = light_sets.select("*", posexplode("prefix").alias("place", "second"))
    shingle_pairs = exploded.select(
        "*", explode(F.slice("prefix", 1, col("place"))).alias("first")
    )
    subset_cols = {
        "signature": xxhash64("first.signature", "second.signature"),
        "reach": col("second.reach"),
    }
    subset_entries = shingle_pairs.withColumns(subset_cols).select(
        *columns, lit(SUBSET_SIZE), lit(True)
    )

    entries = shingle_entries.union(subset_entries).withColumn(
        "indexed", similarity.reached(col("reach"), col("n"), col("n"))
    )
    return entries.filter(col("probes") | col("indexed")).withColumn(
        "group", col("set_id")
    )


def _is_candidate_pair(similarity: SimilarityConfig) -> Column:
    """Return whether an entry and ``other`` are in different groups and their overlap bound meets the threshold."""
    max_overlap = least("reach", "other.reach")
    return (col("group") != col("other.group")) & similarity.reached(
        max_overlap, col("n"), col("other.n")
    )


def _find_unresolved_lists(entries: DataFrame, iteration: int) -> MaterializedTable:
    """Return the posting lists that still have cross-group ``pairs``, each with its largest group and a pivot.

    The first pivot is the set with the highest average shingle frequency, as it is closest to the content its
    near-duplicates share. Later pivots are chosen pseudo-randomly.
    """
    priority = struct(
        col("common") * int(iteration == 0), xxhash64("set_id", lit(iteration))
    )
    pivot = struct(priority.alias("priority"), "set_id", "n", "reach", "group")
    count_cols = {name: col(name).cast("long") for name in ("indexed", "probes")}
    groups = entries.withColumns({**count_cols, "pivot": pivot})
    # Every group is a singleton in the first iteration, so there is nothing to aggregate.
    if iteration:
        sum_exprs = [F.sum(name).alias(name) for name in count_cols]
        groups = groups.groupBy("signature", "group").agg(
            *sum_exprs, F.max("pivot").alias("pivot")
        )
    n_indexed = col("indexed").cast("double")
    n_probes = col("probes")
    list_stats = groups.groupBy("signature").agg(
        (F.sum(n_indexed) * F.sum(n_probes) - F.sum(n_indexed * n_probes)).alias(
            "pairs"
        ),
        F.sum(greatest("indexed", "probes")).alias("entries"),
        F.max(struct((n_indexed + n_probes).alias("size"), "group"))["group"].alias(
            "largest"
        ),
        F.max("pivot").alias("other"),
    )
    return materialize_table(
        list_stats.filter(col("pairs") > 0),
        pairs=F.sum("pairs"),
        entries=F.sum("entries"),
    )


def _pivot_candidates(entries: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Pair each set with the candidate pivot that occurs most often across its posting lists."""
    candidates_by_set = entries.filter(_is_candidate_pair(similarity)).groupBy("set_id")
    return candidates_by_set.agg(
        mode("other.set_id", deterministic=True).alias("other_id")
    )


def _all_candidates(entries: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return all cross-group pairs whose prefixes share a subset or enough individual shingles.

    At least one side of each pair is outside the posting list's largest group, so that group is never self-joined.
    That side is replicated to every tile and the other is hashed to one, which spreads long lists across tasks.
    """
    outside_largest = col("group") != col("largest")
    n_tiles = ceil(col("entries") / _ENTRIES_PER_TILE)
    all_tiles = sequence(lit(0), n_tiles - 1)
    hashed_tile = array(pmod(xxhash64("set_id"), n_tiles))

    def assign_tiles(replicate: Column) -> Column:
        return explode(when(replicate, all_tiles).otherwise(hashed_tile)).alias("tile")

    other = struct("set_id", "n", "reach", "group").alias("other")
    index_side = entries.filter("indexed").select(
        "signature",
        outside_largest.alias("outside"),
        other,
        assign_tiles(outside_largest),
    )
    outside_join_key = explode(
        when(outside_largest, lit([True, False])).otherwise(lit([True]))
    )
    probe_side = (
        entries.filter("probes")
        .drop("other")
        .withColumn("outside", outside_join_key)
        .select("*", assign_tiles(~col("outside")))
    )
    pairs = probe_side.join(index_side, ["signature", "outside", "tile"])
    probe_is_larger = struct("n", "set_id") > struct("other.n", "other.set_id")
    grouped_pairs = pairs.filter(
        probe_is_larger & _is_candidate_pair(similarity)
    ).groupBy("set_id", col("other.set_id").alias("other_id"))
    return (
        grouped_pairs.agg(F.sum("hits").alias("hits"))
        .filter(col("hits") >= SUBSET_SIZE)
        .drop("hits")
    )


def _filter_by_bitmap(
    candidates: DataFrame, sets: MaterializedTable, similarity: SimilarityConfig
) -> MaterializedTable:
    """Prune candidate pairs whose bitmap Hamming distance is too large for the sets to meet the threshold.

    Texts generated from the same template contain only frequent shingles, so nearly all their pairs are
    candidates. This filter avoids shuffling two full sets per pair. It is skipped if there are few candidates.
    """
    pairs = materialize_table(candidates)
    if pairs.rows <= _BITMAP_FILTER_THRESHOLD * sets.rows:
        return pairs
    bitmap = make_arrow_udf(pairs.df.sparkSession, parity_bitmaps, "array<long>")(
        "shingles"
    )
    sketches = materialize_table(
        sets.df.select("set_id", "n", bitmap.alias("bits"))
    ).for_join(row_bytes=64 + 8 * BITMAP_WORDS)
    joined = pairs.df.join(sketches, "set_id").join(
        sketches.toDF("other_id", "other_n", "other_bits"), "other_id"
    )
    hamming_distance = sum(
        bit_count(get("bits", i).bitwiseXOR(get("other_bits", i)))
        for i in range(BITMAP_WORDS)
    )
    n, other_n = col("n"), col("other_n")
    return materialize_table(
        joined.filter(
            similarity.reached((n + other_n - hamming_distance) / 2, n, other_n)
        ).select("set_id", "other_id")
    )


def _salt_pairs(pairs: MaterializedTable) -> MaterializedTable:
    """Add a ``salt`` column to spread skewed ``other_id`` keys, such as a large group's pivot, across tasks."""
    if pairs.rows > _PAIRS_PER_SALT:
        hot_keys = materialize_table(
            pairs.df.groupBy("other_id").count().filter(col("count") > _PAIRS_PER_SALT)
        )
        if hot_keys.rows:
            salt = coalesce(
                pmod(xxhash64("set_id"), ceil(col("count") / _PAIRS_PER_SALT)), lit(0)
            )
            return materialize_table(
                pairs.df.join(hot_keys.for_join(), "other_id", "left")
                .withColumn("salt", salt)
                .drop("count")
            )
    return MaterializedTable(pairs.df.withColumn("salt", lit(0)), pairs.rows, {})


def _verify_candidates(
    candidates: MaterializedTable, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the candidate pairs that meet the threshold, with their intersection and union sizes."""
    pairs = _salt_pairs(candidates)
    left = sets.select("set_id", col("shingles").alias("own")).join(
        pairs.for_join(row_bytes=40), "set_id"
    )
    right = sets.select(
        col("set_id").alias("other_id"), col("shingles").alias("others")
    )
    right = right.join(
        pairs.for_join("other_id", "salt", row_bytes=40).distinct(), "other_id"
    )
    joined = left.join(right.hint("merge"), ["other_id", "salt"])
    overlap = F.size(array_intersect("own", "others"))
    left_size = F.size("own")
    right_size = F.size("others")
    matches = joined.filter(similarity.reached(overlap, left_size, right_size))
    return matches.select(
        "set_id",
        "other_id",
        overlap.alias("intersection"),
        (left_size + right_size - overlap).alias("union"),
    )


def _cluster_sets(
    sets: MaterializedTable, similarity: SimilarityConfig
) -> MaterializedTable:
    """Map each matched set (``node``) to the smallest set id in its connected component (``root``)."""
    entries = materialize_table(_build_inverted_index(sets.df, similarity)).df
    components = MaterializedTable(
        sets.df.select(col("set_id").alias("node"), col("set_id").alias("root")).limit(
            0
        ),
        0,
        {},
    )
    pair_budget, prev_n_pairs = None, float("inf")
    for iteration in count():
        unresolved = _find_unresolved_lists(entries, iteration)
        if not unresolved.rows:
            return components
        list_cols = ("largest", "entries", "other")
        entries = entries.join(
            unresolved.for_join("signature", *list_cols, row_bytes=128), "signature"
        )
        # Keep using pivots while the remaining pairs exceed the budget and the last iteration removed at least 25%.
        n_pairs = unresolved.measures["pairs"]
        pair_budget = pair_budget or 2 * unresolved.measures["entries"]
        is_final = n_pairs <= pair_budget or n_pairs > 0.75 * prev_n_pairs
        candidates = (_all_candidates if is_final else _pivot_candidates)(
            entries, similarity
        )
        edges = _verify_candidates(
            _filter_by_bitmap(candidates, sets, similarity), sets.df, similarity
        ).select("set_id", "other_id")
        components = connected_components(components.df.union(edges))
        if is_final:
            return components
        regrouped = entries.join(
            components.for_join(), col("set_id") == col("node"), "left"
        )
        regrouped = regrouped.withColumn("group", coalesce("root", "set_id")).drop(
            "node", "root", *list_cols
        )
        entries = materialize_table(regrouped).df
        prev_n_pairs = n_pairs


def _with_representatives(corpus: _Corpus, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's ``key``, ``n`` and representative (``leader``): its group's smallest key, null ids last."""
    components = _cluster_sets(corpus.sets, similarity)
    sets = corpus.sets.df.join(
        components.for_join(), col("set_id") == col("node"), "left"
    )
    # The group key is the component root or, for pruned classes, the digest that all their rows share.
    roots = materialize_table(
        sets.select("digest", coalesce("root", "set_id").alias("root"))
    )
    members = corpus.members.df.join(roots.for_join(), "digest", "left")
    group_key = struct(
        "root", when(col("root").isNull(), col("digest")).alias("digest")
    )
    members = materialize_table(members.select("key", "n", group_key.alias("group"))).df

    min_key = F.min(struct(col("key.id").isNull().alias("unnamed"), "key"))["key"]
    group_stats = (
        members.filter(col("n") > 0)
        .groupBy("group")
        .agg(min_key.alias("leader"), F.count("*").alias("rows"))
    )
    representatives = materialize_table(
        group_stats.filter(col("rows") > 1).drop("rows")
    )
    assignments = members.join(representatives.for_join(row_bytes=128), "group", "left")
    return assignments.select("key", "n", coalesce("leader", "key").alias("leader"))


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each document's id, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    A text shorter than the shingle width counts as one shingle. Null texts and texts without words have an empty
    set and never match. Duplicate rows are preserved, and ``component_id`` is null only if every id in the group
    is null. Other columns are ignored, and empty input produces empty output.
    """
    assignments = _with_representatives(
        _prepare_corpus(docs, similarity, id_col, text_col), similarity
    )
    return assignments.select("key.id", col("n").cast("long"), "leader.id").toDF(
        id_col, "n_shingles", "component_id"
    )


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct sets, and a mapping from each document to its class of identical sets.

    Pairs are (class_id, other_class_id, intersection, union) with the smaller id first. A class's id is its
    smallest document id. Edge cases are handled as in :func:`find_near_duplicate_groups`. Unlike that function,
    the cost is quadratic in the size of a near-duplicate group, because the output is quadratic too.
    """
    corpus = _prepare_corpus(docs, similarity, id_col, text_col)
    members = corpus.members.df
    classes = materialize_table(
        members.filter(col("n") > 0)
        .groupBy("digest")
        .agg(F.min("key.id").alias("class_id"))
    ).df
    membership = members.join(classes, "digest", "left").select(
        col("key.id").alias(id_col), coalesce("class_id", "key.id").alias("class_id")
    )
    entries = materialize_table(_build_inverted_index(corpus.sets.df, similarity)).df
    entries = entries.join(
        _find_unresolved_lists(entries, 0).for_join("signature", "largest", "entries"),
        "signature",
    )
    candidates = _filter_by_bitmap(
        _all_candidates(entries, similarity), corpus.sets, similarity
    )
    pairs = _verify_candidates(candidates, corpus.sets.df, similarity)
    class_lookup = corpus.sets.df.join(classes, "digest").select("set_id", "class_id")
    pairs = pairs.join(class_lookup.toDF("set_id", "one"), "set_id").join(
        class_lookup.toDF("other_id", "two"), "other_id"
    )
    ordered_ids = least("one", "two").alias("class_id"), greatest("one", "two").alias(
        "other_class_id"
    )
    return pairs.select(*ordered_ids, "intersection", "union"), membership


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each group from :func:`find_near_duplicate_groups`, with all its columns.

    Rows with the same id and text are deduplicated. Otherwise, texts without words never match and are all kept.
    """
    assignments = _with_representatives(
        _prepare_corpus(docs, similarity, id_col, text_col), similarity
    )
    key_stats = assignments.groupBy("key").agg(
        bool_or(col("key") == col("leader")).alias("leads"), F.count("*").alias("n")
    )
    duplicate_keys = materialize_table(
        key_stats.filter(~col("leads") | (col("n") > 1)), repeated=count_if("leads")
    )
    unique_docs = join_by_row_key(docs, duplicate_keys, id_col, text_col, "left_anti")
    if not duplicate_keys.measures["repeated"]:
        return unique_docs
    representative_keys = MaterializedTable(
        duplicate_keys.df.filter("leads"), duplicate_keys.measures["repeated"], {}
    )
    exact_duplicates = join_by_row_key(
        docs, representative_keys, id_col, text_col, "left_semi"
    )
    return unique_docs.union(exact_duplicates.dropDuplicates([id_col, text_col]))
