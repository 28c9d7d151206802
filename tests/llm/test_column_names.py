"""Check that every operator preserves extra columns, even those named like its temporary columns."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import lit

from keepline.llm import (
    bpe,
    decontamination,
    jaccard,
    language,
    pii,
    quality,
    sharding,
    token_counts,
)
from keepline.llm.tables import make_temp_column_names
from keepline.session import create_local_dataframe
from tests.llm.support import documents, tokenizer

INTERNAL_COLUMN_STEMS = "edited guess parts statistics address bytes entry slot found row_key found_key cuts coded".split()
EXTRA_COLUMNS = [
    f"_{stem}{suffix}" for stem in INTERNAL_COLUMN_STEMS for suffix in ("", "0")
]


def edit(docs):
    counted_df = token_counts.count_tokens(docs, tokenizer())
    return token_counts.apply_edits(
        counted_df.withColumn("edits", lit(None)), tokenizer()
    )


def flag(docs):
    benchmark = create_local_dataframe(
        docs.sparkSession, [(1, "write to me")], "item_id long, text string"
    )
    return decontamination.flag_contaminated(
        docs, decontamination.find_overlaps(docs, benchmark)
    )


OPERATORS = {
    "token_counts": edit,
    "language": lambda docs: language.predict_language(
        docs, language.fit(docs.withColumn("lang", lit("en")), steps=2)
    ),
    "quality": lambda docs: quality.score(docs, quality.RuleEnsemble(0.0, {})),
    "sharding": sharding.assign_shards,
    "bpe": lambda docs: bpe.encode_and_decode(docs, tokenizer()),
    "jaccard": jaccard.drop_near_duplicates,
    "decontamination": flag,
    "pii": pii.redact,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_extra_columns(spark, name):
    # The email address is synthetic.
    docs = documents(spark, ["write to me@example.org", "other"]).withColumns(
        {name: lit(name) for name in EXTRA_COLUMNS}
    )
    assert [
        list(row) for row in OPERATORS[name](docs).select(*EXTRA_COLUMNS).collect()
    ] == [EXTRA_COLUMNS] * 2


def test_temp_column_names_avoid_case_insensitive_collisions(spark):
    docs = documents(spark, []).withColumn("_SLOT0", lit(1))
    assert make_temp_column_names(docs, "slot", "cuts", besides=["_cuts0"]) == [
        "_slot1",
        "_cuts1",
    ]
