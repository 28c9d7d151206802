from __future__ import annotations

import random

from pyspark.sql.functions import array, col, lit, struct, when

from keepline.llm.queries import count_tokens_with_edits
from keepline.llm.token_counts import EDITS_SCHEMA, apply_edits, count_tokens
from keepline.session import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    expected_token_ids,
    tokenizer,
    words,
)

EDITED_TEXT_SCHEMA = f"text string, edits {EDITS_SCHEMA}"


def make_edit(start, end, text) -> dict:
    return {"start": start, "end": end, "text": text}


def random_revision(rng: random.Random, text: str) -> tuple[list[dict], str]:
    """Return non-overlapping edits that tend to merge and split words, along with the edited text."""
    offsets = sorted(
        rng.sample(
            range(len(text) + 1), min(2 * rng.randint(1, 3), (len(text) + 1) // 2 * 2)
        )
    ) or [0, 0]
    edits = [
        make_edit(
            start,
            rng.choice([start, min(start + 1, end), end]),
            random_text(rng, rng.choice([0, 1, 3, 60])),
        )
        for start, end in zip(offsets[::2], offsets[1::2])
    ]
    for edit in reversed(edits):
        text = text[: edit["start"]] + edit["text"] + text[edit["end"] :]
    return edits, text


def random_text(rng: random.Random, length: int) -> str:
    return "".join(rng.choices([*"aethsl  \n'.,1é語🙂 \x1c", "'ll", " the"], k=length))


def test_token_counts_stay_exact_across_revisions(spark):
    rng, rows = random.Random(1), []
    for _ in range(400):
        text = original = random_text(rng, rng.choice([0, 2, 30, 200]))
        revisions = []
        for _ in range(3):
            edits, text = random_revision(rng, text)
            revisions.append(edits)
        rows.append((original, revisions, text))
    docs = create_local_dataframe(
        spark, rows, f"text string, revisions array<{EDITS_SCHEMA}>, final string"
    )
    counts_df = count_tokens(docs, tokenizer(), leaf_chars=4)
    for i in range(3):
        counts_df = apply_edits(
            counts_df.withColumn("edits", col("revisions")[i]),
            tokenizer(),
            leaf_chars=4,
        )
    for row in counts_df.collect():
        assert (row.text, row.n_tokens) == (
            row.final,
            len(expected_token_ids(row.final)),
        )
        for sums in row.token_tree:
            assert all(
                sums[node] == sums[2 * node] + sums[2 * node + 1]
                for node in range(1, len(sums) // 2)
            )


def test_edit_to_long_text_reencodes_only_affected_region(spark):
    text = " ".join(words(random.Random(2), 100_000))
    docs = create_local_dataframe(
        spark, [(text, [make_edit(300_000, 300_004, "new words")])], EDITED_TEXT_SCHEMA
    )
    row = apply_edits(count_tokens(docs, tokenizer()), tokenizer()).first()
    assert row.n_tokens == len(
        expected_token_ids(text[:300_000] + "new words" + text[300_004:])
    )
    assert 0 < row.reencoded_chars < 1_000


def test_handles_null_out_of_range_and_overlapping_edits(spark):
    cases = [
        (None, [make_edit(0, 0, "new")], "new"),
        (None, None, ""),
        ("abc", [None, make_edit(None, 2, "x")], "abc"),
        ("abc", [make_edit(-5, 1, None), make_edit(99, None, "!")], "bc!"),
        ("abcdef", [make_edit(2, 5, "Y"), make_edit(1, 4, "X")], "aXYf"),
        (
            "abc",
            [make_edit(1, 1, "b"), make_edit(1, 0, "a"), make_edit(1, 1, "a")],
            "aaabbc",
        ),
        ("abc def", [make_edit(0, 99, "")], ""),
    ]
    counts_df = count_tokens(
        create_local_dataframe(spark, [case[:2] for case in cases], EDITED_TEXT_SCHEMA),
        tokenizer(),
    )
    expected = [(text, len(expected_token_ids(text))) for *_, text in cases]
    null_trees_df = counts_df.withColumn(
        "token_tree", when(lit(False), col("token_tree"))
    )
    for df in (counts_df, null_trees_df):
        assert [
            (row.text, row.n_tokens) for row in apply_edits(df, tokenizer()).collect()
        ] == expected


def test_handles_edge_cases_duplicates_column_collisions_and_empty_input(spark):
    texts = EDGE_CASE_TEXTS * 2
    docs = documents(spark, texts, [None] * len(texts)).withColumns(
        {"n_tokens": lit("x"), "token_tree": lit(1)}
    )
    assert [row.n_tokens for row in count_tokens(docs, tokenizer()).collect()] == [
        len(expected_token_ids(t)) for t in texts
    ]
    assert (
        apply_edits(
            count_tokens(
                create_local_dataframe(spark, [], EDITED_TEXT_SCHEMA), tokenizer()
            ),
            tokenizer(),
        ).count()
        == 0
    )


def test_persisted_token_trees_support_incremental_edits(spark, tmp_path):
    text = " ".join(words(random.Random(3), 5_000))
    count_tokens(documents(spark, [text]), tokenizer()).write.parquet(
        str(tmp_path / "counted")
    )
    edits = create_local_dataframe(
        spark,
        [(0, [make_edit(900, 905, "later")])],
        f"doc_id long, edits {EDITS_SCHEMA}",
    )
    row = apply_edits(
        spark.read.parquet(str(tmp_path / "counted")).join(edits, "doc_id"), tokenizer()
    ).first()
    assert (
        row.n_tokens == len(expected_token_ids(text[:900] + "later" + text[905:]))
        and row.reencoded_chars < 1_000
    )


def test_token_counts_before_and_after_edits(spark):
    edits = array(
        struct(
            lit(10**6).alias("start"),
            lit(None).alias("end"),
            lit(" more").alias("text"),
        )
    )
    rows = count_tokens_with_edits(documents(spark, EDGE_CASE_TEXTS), edits).collect()
    assert [(row.n_tokens, row.n_tokens_edited) for row in rows] == [
        (len(expected_token_ids(text)), len(expected_token_ids(f"{text or ''} more")))
        for text in EDGE_CASE_TEXTS
    ]
