"""Predefined queries built on the corpus operators. Most take ``(spark, data_dir)``.

``data_dir`` contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality),
``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding, label), each as
``<table>.parquet``.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    length,
    lit,
    lower,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from keepline.llm import (
    bpe,
    chat,
    decontamination,
    divergence,
    jaccard,
    language,
    neighbours,
    pii,
    quality,
    sharding,
    token_counts,
    vector_codes,
    warc,
)
from keepline.llm.tables import held_out
from keepline.session import get_parallelism, make_scratch_path

QUERY_VECTOR_STEP = 20

_CORE_BYTES = 4 << 20


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning megabyte-scale inputs whose few row groups would leave most cores idle."""
    docs = read_table(spark, data_dir, "documents")
    size_bytes = int(docs._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    needs_repartition = len(docs._jdf.inputFiles()) < get_parallelism(
        spark
    ) and _CORE_BYTES < size_bytes < _CORE_BYTES * get_parallelism(spark)
    return docs.repartition(get_parallelism(spark)) if needs_repartition else docs


def count_tokens_with_edits(docs: DataFrame, edits: Column) -> DataFrame:
    """Return each document's token count before and after ``edits``, and the number of re-encoded characters."""
    tokenizer = bpe.Tokenizer.load()
    counts_df = token_counts.count_tokens(
        docs.select("doc_id", "text", edits.alias("edits")), tokenizer
    )
    return token_counts.apply_edits(
        counts_df.withColumn("unedited", col("n_tokens")), tokenizer
    ).select(
        "doc_id",
        col("unedited").alias("n_tokens"),
        col("n_tokens").alias("n_tokens_edited"),
        "reencoded_chars",
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every twentieth embedding, excluding self-matches."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % QUERY_VECTOR_STEP == 0)
    return neighbours.search(neighbours.build_index(vectors), queries, k=20)


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and its probability, excluding the held-out third from training."""
    docs = read_documents(spark, data_dir)
    predictions = language.predict_language(
        docs, language.fit(docs.filter(~held_out()))
    )
    return predictions.select(
        "doc_id",
        held_out().alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality, excluding the held-out third's labels from training."""
    docs = read_documents(spark, data_dir)
    model = quality.fit(docs, read_table(spark, data_dir, "labels").filter(~held_out()))
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return quality.score(docs, model, out="score").select(
        "doc_id", held_out().alias("held_out"), "score", predicted
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as shards of at most 16 MiB of text, and read back their shard assignments."""
    sharded_docs = sharding.assign_shards(read_table(spark, data_dir, "documents"))
    output_dir = make_scratch_path(spark)
    sharding.write_shards(sharded_docs, output_dir)
    text_bytes = coalesce(octet_length("text"), lit(0)).cast("long").alias("text_bytes")
    written_docs = spark.read.schema(sharded_docs.schema).parquet(output_dir)
    return written_docs.select(
        "doc_id", text_bytes, "shard", "shard_depth", "shard_bytes", "shard_rows"
    )


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as WARC files, and read back each record's type, payload size and payload digest."""
    output_dir = make_scratch_path(spark)
    warc.write_archives(read_table(spark, data_dir, "pages"), output_dir)
    records = warc.read_archives(spark, output_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded bytes."""
    tokenizer = bpe.Tokenizer.load()
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return bpe.encode_and_decode(docs, tokenizer).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and near-duplicate group at a Jaccard threshold of 0.75."""
    return jaccard.find_near_duplicate_groups(read_documents(spark, data_dir))


def flag_benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, and report the item with the largest overlap."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    overlaps = decontamination.find_overlaps(
        docs, read_table(spark, data_dir, "benchmark")
    )
    flagged_docs = decontamination.flag_contaminated(docs, overlaps)
    return flagged_docs.select(
        "doc_id", "contaminated", "n_items", "item_id", "matched_words"
    )


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize PII per document: base span counts and digest, all spans as ``kind:start:end``, and their count."""
    pii_df = pii.detect_pii(read_documents(spark, data_dir).select("doc_id", "text"))
    base_spans = F.filter("pii_spans", lambda span: span["base"])

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def count_base_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return pii_df.select(
        "doc_id",
        *map(count_base_spans, ("email", "ip", "card", "phone")),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("pii_spans")).alias("spans"),
        size("pii_spans").cast("long").alias("n_spans"),
    )


def summarize_formatted(turns: DataFrame) -> DataFrame:
    """Format (conv_id, turn, role, text) rows, and return digests of each conversation's parsed turns and loss targets.

    Digests cover a whole conversation, so each must fit in a Spark string. Formatting alone has no such limit.
    """
    grouped_parts = chat.format_conversations(turns).groupBy("conv_id")
    sorted_parts = sort_array(collect_list(struct("first_turn", "segments")))
    conversations = grouped_parts.agg(
        flatten(sorted_parts["segments"]).alias("segments"),
        F.max("verdict").alias("verdict"),
    )
    segments = col("segments")
    formatted_df = conversations.withColumns(
        {
            "text": chat.formatted_text(segments),
            "learned": chat.loss_target_text(segments),
        }
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return formatted_df.withColumn("turns", chat.parse_turns(col("text"))).select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("learned").cast("long").alias("loss_chars"),
        sha2("learned", 256).alias("loss_sha256"),
        length("text").cast("long").alias("formatted_chars"),
        "verdict",
    )


def audit_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's distance to every other source and its 50 most distinctive terms, per language."""
    counts = divergence.count_terms(read_documents(spark, data_dir))
    pairs = divergence.source_distances(counts).select(
        "lang", "source", lit("pair"), "other", "distance", "rank"
    )
    terms = divergence.distinctive_terms(counts).select(
        "lang", "source", lit("term"), "term", "excess", "rank"
    )
    return pairs.union(terms).toDF("lang", "source", "part", "item", "value", "rank")


def compress_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's eight-byte code, its quantization error, the per-label error and a codebook digest."""
    vectors = read_table(spark, data_dir, "embeddings")
    codebooks = vector_codes.fit(vectors)
    encoded = vector_codes.encode(vectors, codebooks).select(
        "vec_id", "label", "code", "error"
    )
    digest = hashlib.sha256(
        ",".join(map(str, codebooks.entries.flat)).encode()
    ).hexdigest()
    return vector_codes.with_group_error(encoded, "label", "label_error").select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(digest).alias("codebooks_sha256"),
    )
