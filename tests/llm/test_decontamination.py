from __future__ import annotations

import random
from itertools import combinations

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from keepline.llm import decontamination, tables
from keepline.session import settings, create_local_dataframe
from tests.llm.support import EDGE_CASE_TEXTS, documents, uses_python_udf, words

ITEM_SCHEMA = "item_id long, text string"


def find_overlapping_windows(doc: list[str], item: list[str]) -> list[tuple[int, int]]:
    window_size, max_mismatches = (
        (13, 2) if len(item) >= 13 else (len(item), int(len(item) >= 7))
    )
    starts = [
        (i, j)
        for i in range(len(doc) - window_size + 1)
        for j in range(len(item) - window_size + 1)
    ]
    return [
        (i, j)
        for i, j in starts
        if sum(a != b for a, b in zip(doc[i : i + window_size], item[j:]))
        <= max_mismatches
    ]


@pytest.mark.parametrize("broadcast_bytes", [tables.BROADCAST_BYTES, 0])
def test_overlaps_match_brute_force_window_comparison(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(tables, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(11)
    items = [words(rng, length) for length in (7, 8, 12, 13, 14, 30, 45, 1, 2, 6, 9)]
    texts = [
        ["x" if position in pair else w for position, w in enumerate(items[3])]
        for pair in combinations(range(13), 2)
    ]
    for _ in range(300):
        item, mutation_rate = rng.choice(items), rng.choice([0, 0, 0.1, 0.25])
        passage = [
            "x" if rng.random() < mutation_rate else word
            for word in item[rng.choice([0, 0, 3]) :]
        ]
        texts.append(
            words(rng, rng.choice([0, 20])) + passage + words(rng, rng.choice([0, 20]))
        )

    expected = set()
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            if windows := find_overlapping_windows(text, item):
                (i, j), span = windows[0], windows[-1][0] - windows[0][0] + min(
                    13, len(item)
                )
                expected.add(
                    (
                        doc_id,
                        item_id,
                        i,
                        j,
                        span,
                        sum(a == b for a, b in zip(text[i : i + span], item[j:])),
                    )
                )
    docs = documents(spark, [", ".join(text).upper() for text in texts])
    overlaps = decontamination.find_overlaps(
        docs,
        create_local_dataframe(spark, enumerate(map(" ".join, items)), ITEM_SCHEMA),
    )
    assert not uses_python_udf(overlaps)
    assert {(row.key.id, *row[1:]) for row in overlaps.collect()} == expected
    assert 78 < len(expected) < len(texts)


@pytest.mark.parametrize("broadcast_bytes", [tables.BROADCAST_BYTES, 0])
def test_handles_edge_case_rows_column_collisions_and_empty_input(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(tables, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(12)
    passage = " ".join(words(rng, 20))
    filler = " ".join(words(rng, 100_000))
    benchmark = create_local_dataframe(
        spark,
        [(4, passage), (2, passage.upper()), (3, None), (5, ""), (None, passage)],
        ITEM_SCHEMA,
    )
    texts = [*EDGE_CASE_TEXTS, passage, passage, f"{filler} {passage}"]
    docs = documents(spark, texts, [None] * len(texts)).withColumns(
        {"item_id": lit("x"), "key": lit(1)}
    )
    overlaps = decontamination.find_overlaps(docs, benchmark)
    flagged_df = decontamination.flag_contaminated(docs, overlaps)
    actual = flagged_df.select(
        "contaminated", "n_items", "item_id", "matched_words", "key"
    ).collect()
    assert (
        sorted(map(tuple, actual))
        == [(False, 0, None, 0, 1)] * len(EDGE_CASE_TEXTS) + [(True, 1, 2, 20, 1)] * 3
    )
    clean_df = decontamination.drop_contaminated(docs, overlaps)
    assert clean_df.columns == docs.columns and {
        row.text for row in clean_df.collect()
    } == set(EDGE_CASE_TEXTS)
    assert decontamination.find_overlaps(docs, benchmark.limit(0)).count() == 0
    assert decontamination.find_overlaps(docs.limit(0), benchmark).count() == 0


def test_matches_short_and_unspaced_items_and_breaks_ties(spark):
    # Synthetic questions. One document contains two items of equal length; another has an item with one character changed.
    short = "Which planet is closest to the sun?"
    unspaced = "哪一颗行星离太阳最近，为什么？"
    other = "a b c d e f g"
    benchmark = create_local_dataframe(
        spark, [(5, short), (6, unspaced), (4, other), (7, "Yes")], ITEM_SCHEMA
    )
    docs = documents(
        spark,
        [
            short,
            "yes",
            "哪一颗",
            f"{short} {other}",
            "请问" + unspaced.replace("近", "远") + "谢谢",
        ],
    )

    def get_matched_item_ids(config: decontamination.OverlapConfig) -> list:
        flagged_df = decontamination.flag_contaminated(
            docs, decontamination.find_overlaps(docs, benchmark, config)
        )
        return [row.item_id for row in flagged_df.orderBy("doc_id").collect()]

    assert get_matched_item_ids(decontamination.OverlapConfig()) == [5, 7, None, 4, 6]
    assert get_matched_item_ids(decontamination.OverlapConfig(min_words=2)) == [
        5,
        None,
        None,
        4,
        6,
    ]


def test_tiled_join_finds_all_items_with_shared_instruction(spark, monkeypatch):
    monkeypatch.setattr(tables, "BROADCAST_BYTES", 4_000)
    monkeypatch.setattr(decontamination, "TILE_SEEDS", 4)
    rng = random.Random(13)
    instruction = words(rng, 15)
    items = [" ".join(instruction + words(rng, 10)) for _ in range(50)]
    docs = documents(
        spark, [" ".join(instruction), " ".join(instruction[:10]), items[7]]
    )
    overlaps = decontamination.find_overlaps(
        docs, create_local_dataframe(spark, enumerate(items), ITEM_SCHEMA)
    )
    actual = sorted((row.key.id, row.item_id) for row in overlaps.collect())
    assert actual == [(doc_id, item_id) for doc_id in (0, 2) for item_id in range(50)]


def test_seed_join_spreads_hot_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(tables, "BROADCAST_BYTES", 4_000)
    item_seeds = tables.materialize_table(
        spark.range(20_000).selectExpr("id item", "0 item_place", "7L seed")
    )
    text_seeds = tables.materialize_table(
        spark.range(10).selectExpr("id key", "7L seed")
    ).df
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        joined_df = decontamination._join_seeds(text_seeds, item_seeds)
        partition_sizes = [
            row_count
            for _, row_count in joined_df.groupBy(spark_partition_id())
            .count()
            .collect()
        ]
    assert sum(partition_sizes) == 200_000 and max(partition_sizes) < 50_000


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss a window"):
        decontamination.OverlapConfig(masks=("111111",))
