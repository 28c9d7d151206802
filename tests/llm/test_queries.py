from __future__ import annotations

import duckdb
import pytest

from keepline.llm import queries, queries_sql
from tests.support import assert_same_rows, data_folder, rows


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("archive_pages", "pages"),
        ("group_near_duplicates", "documents"),
        ("audit_sources", "documents"),
    ],
)
def test_query_matches_reference_sql(spark, name, table):
    data_dir = data_folder("sf0.01")
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
        )
        expected = (
            connection.sql(getattr(queries_sql, name.upper()))
            .to_arrow_table()
            .to_pylist()
        )
    assert_same_rows(rows(getattr(queries, name)(spark, data_dir)), expected)


def test_contamination_check_flags_exact_matches_and_requires_ngram_overlap(spark):
    data_dir = data_folder("sf0.01")
    items = dict(
        queries.read_table(spark, data_dir, "benchmark")
        .select("item_id", "text")
        .collect()
    )
    texts = dict(
        queries.read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    flags = queries.flag_benchmark_overlaps(spark, data_dir).collect()
    assert sorted(row.doc_id for row in flags) == sorted(texts)
    exact_match_ids = {
        doc_id
        for doc_id, text in texts.items()
        if any(item in text for item in items.values())
    }
    assert exact_match_ids and exact_match_ids <= {
        row.doc_id for row in flags if row.contaminated
    }
    for row in (row for row in flags if row.contaminated):
        words = items[row.item_id].split()
        assert any(
            " ".join(words[i : i + 4]) in texts[row.doc_id]
            for i in range(len(words) - 3)
        )
