"""Small synthetic corpora and helpers for the LLM tests."""

from __future__ import annotations

import base64
import os
import random
from functools import cache

import tiktoken
from pyspark.sql import DataFrame

from keepline.llm import bpe
from keepline.session import create_local_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r\n",
    "12 345 !!",
    "a",
    "don't you'll  it's\n\n x ",
    "日本語のテキスト。🙂 é  x\x1c",
]


def documents(spark, texts: list, ids: list | None = None) -> DataFrame:
    return create_local_dataframe(
        spark, zip(range(len(texts)) if ids is None else ids, texts), DOCUMENT_SCHEMA
    )


def words(rng: random.Random, count: int) -> list[str]:
    """Generate random words with a low probability of duplicates."""
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(3, 8)))
        for _ in range(count)
    ]


@cache
def tokenizer() -> bpe.Tokenizer:
    return bpe.Tokenizer.load()


@cache
def tiktoken_encoding() -> tiktoken.Encoding:
    with open(
        os.path.join(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_RANK_FILE), "rb"
    ) as rank_file:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, rank_file)
        }
    return tiktoken.Encoding(
        "expected", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def expected_token_ids(text: str | None) -> list[int]:
    return tiktoken_encoding().encode_ordinary(text or "")


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("Python", "Pandas", "Arrow"))
