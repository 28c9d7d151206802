"""Corpus preprocessing pipeline: language ID, deduplication, decontamination, PII redaction and tokenization.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages but the
last return the same columns as their input. Every stage accepts an empty DataFrame, processes texts without
truncation, and passes extra columns through unchanged, regardless of their names or null values.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, struct

from keepline.functions.columns import column
from keepline.llm import bpe, decontamination, jaccard, language, pii
from keepline.llm.queries import read_table
from keepline.llm.tables import run_steps


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language can't be identified, and fill null ``lang`` values with the prediction.

    The model is trained on the input's own labels. Null texts and texts with no letters are dropped. If no document is
    labelled, the rest are kept with language ``und``. Long texts are classified by a vote over all their windows, with
    ties broken by language name. Duplicate rows are kept or dropped together. Input columns that share a name with a
    prediction column are preserved.
    """
    packed_df = docs.select(struct(*map(column, docs.columns)).alias("row"), "text")
    filtered_df = language.filter_by_language_score(packed_df, language.fit(docs))
    return filtered_df.select(
        col("row").withField("lang", coalesce("row.lang", "lang_pred")).alias("row")
    ).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each cluster of exact and near duplicates.

    Identical rows collapse to one. Null and empty texts match nothing and are kept, null ids sort last in their
    cluster, and long texts are compared on all shingles. Input columns that share a name with the join's internal
    columns are preserved.
    """
    return jaccard.drop_near_duplicates(docs)


def drop_benchmark_overlaps(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table in ``sf_dir``.

    Texts are searched in full, and null and empty texts are kept. Duplicate rows are kept or dropped together, even
    without an id. No columns are added or replaced.
    """
    overlaps = decontamination.find_overlaps(
        docs, read_table(spark, sf_dir, "benchmark")
    )
    return decontamination.drop_contaminated(docs, overlaps)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]`` and recompute ``n_chars``.

    Null and empty texts are unchanged, and long texts are searched in full. All rows are kept, including duplicates,
    and no other columns are modified.
    """
    return pii.redact(docs).withColumn("n_chars", length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace ``token_ids``, ``n_tokens`` and ``round_trip`` (whether the ids decode to the original text).

    Null and empty texts produce no ids, long texts are encoded in full, and all rows are kept, including duplicates.
    """
    decoded_df = bpe.encode_and_decode(
        docs, bpe.Tokenizer.load(), bytes_col="round_trip"
    )
    original_bytes = coalesce("text", lit("")).cast("binary")
    return decoded_df.withColumns(
        {
            "round_trip": col("round_trip") == original_bytes,
            "n_tokens": size("token_ids").cast("long"),
        }
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_overlaps),
    ("pii", redact_personal_data),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    steps = [partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES]
    return run_steps(read_table(spark, sf_dir, "documents"), steps)
