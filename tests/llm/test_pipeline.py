from __future__ import annotations

import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from keepline.llm import queries
from keepline.session import configure_shared_folder, create_local_dataframe
from tests.llm.support import expected_token_ids, words
from tests.support import data_folder
from tests.test_lost_executors import losing_executors

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder() -> str:
    return data_folder("sf0.001")


def test_pipeline_applies_every_stage_despite_executor_loss(spark, folder, tmp_path):
    docs, benchmark = (
        queries.read_table(spark, folder, table) for table in ("documents", "benchmark")
    )
    english_words = [
        word
        for row in docs.filter("lang = 'en'").collect()
        for word in row.text.split()
        if word.isalpha()
    ]
    rng = random.Random(15)
    clean, duplicate, contaminated, pii_text = (
        " ".join(rng.choices(english_words, k=200)).lower() for _ in range(4)
    )
    # Synthetic documents: one per pipeline outcome, a duplicate row, and rows with nulls.
    texts = [
        clean,
        duplicate,
        duplicate,
        f"{duplicate} more",
        f"{contaminated} {benchmark.first().text}",
        f"{pii_text} me@example.org",
    ]
    injected_rows = [
        (1000 + i, text, None, None, None)
        for i, text in enumerate([*texts, None, "", "123 !!"])
    ]
    extra_columns = {name: lit("kept") for name in ("lang_pred", "key", "row", "words")}
    input_df = docs.union(
        create_local_dataframe(
            spark, [*injected_rows, injected_rows[0]], DOCUMENT_SCHEMA
        )
    ).withColumns(extra_columns)
    input_df.withColumn("token_ids", lit(0)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))

    paths_before = set(Path(configure_shared_folder(spark)).iterdir())
    with losing_executors(spark):
        rows = sorted(
            corpus_pipeline.run(spark, str(tmp_path)).collect(),
            key=lambda row: row.doc_id,
        )
    paths_after = set(Path(configure_shared_folder(spark)).iterdir())
    assert paths_before < paths_after and len(paths_after - paths_before) == 1
    assert [(row.doc_id, row.text, row.lang) for row in rows if row.doc_id >= 1000] == [
        (1000, clean, "en"),
        (1001, duplicate, "en"),
        (1005, f"{pii_text} [EMAIL]", "en"),
    ]
    assert len(rows) > 0.75 * docs.count()
    for row in rows:
        assert (
            row.round_trip
            and row.token_ids == expected_token_ids(row.text)
            and row.n_chars == len(row.text)
        )
        assert {row[name] for name in extra_columns} == {"kept"}


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_empty_input(spark, folder, name, stage):
    docs = create_local_dataframe(spark, [], DOCUMENT_SCHEMA)
    result_df = stage(spark, docs, folder)
    assert result_df.count() == 0
    assert result_df.dtypes[:5] == docs.dtypes and (
        name == "bpe" or result_df.columns == docs.columns
    )


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", [3, 3, 4, None]),
        ("near_duplicates", [1, 2, 3, 4]),
        ("decontamination", [1, 2, 3, 3]),
        ("pii", [1, 2, 3, 3, 4, None]),
        ("bpe", [1, 2, 3, 3, 4, None]),
    ],
)
def test_each_stage_handles_edge_case_rows_and_column_collisions(
    spark, folder, name, kept
):
    # A long synthetic text that ends with an email address and a benchmark item.
    item = queries.read_table(spark, folder, "benchmark").first().text
    long_text = f"{' '.join(words(random.Random(18), 60_000))} me@example.org {item}"
    texts = {1: None, 2: "", 3: "twice", 4: long_text, None: f"{long_text} more"}
    rows = [
        (doc_id, texts[doc_id], "en" if doc_id == 3 else None, None, None)
        for doc_id in (*texts, 3)
    ]
    extra_columns = {
        column: lit("kept")
        for column in (
            "lang_score",
            "key",
            "leads",
            "pii_spans",
            "_row_key0",
            "_coded0",
        )
    }
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark,
        create_local_dataframe(spark, rows, DOCUMENT_SCHEMA).withColumns(extra_columns),
        folder,
    )
    actual = result_df.collect()
    assert Counter(row.doc_id for row in actual) == Counter(kept)
    for row in actual:
        text = texts[row.doc_id]
        assert row.text == (
            text.replace("me@example.org", "[EMAIL]")
            if name == "pii" and text
            else text
        )
        assert {row[column] for column in extra_columns} == {"kept"}
        assert name != "bpe" or (
            row.round_trip and row.token_ids == expected_token_ids(text)
        )
