from __future__ import annotations

import os
from collections import Counter
from functools import partial

import pytest
from pyspark.sql.functions import col, spark_partition_id, substring_index

from keepline.functions.csv import count_fields, parse_header, split_fields
from keepline.plans.ingest import crawl_uploads, ingest_uploads
from keepline.session import (
    checkpoint,
    get_parallelism,
    settings,
    create_local_dataframe,
)
from keepline.sources.lake import read_table
from keepline.sources.raw_layer import RawLayer
from keepline.sources.uploads import Uploads
from tests.support import assert_same_rows, create_df, rows, write_uploads

# Synthetic CSV lines mapped to their expected fields, or None if deliberately malformed.
CSV_LINE_CASES = {
    "a, b ,": ["a", " b ", ""],
    '"a,b","say ""hi""",""': ["a,b", 'say "hi"', ""],
    '"""",$1,\\': ['"', "$1", "\\"],
    ',"",': ["", "", ""],
    '"open,b': None,
    'a"b,c': None,
    '"a"b,c': None,
    ' "a",b': None,
}


def test_field_parsing_follows_rfc_4180(spark):
    lines_df = create_local_dataframe(
        spark, [(line,) for line in CSV_LINE_CASES], "line string"
    )
    result = lines_df.select(
        "line", split_fields(col("line")), count_fields(col("line"))
    ).collect()
    assert {line: (fields, count) for line, fields, count in result} == {
        k: (v, v and len(v)) for k, v in CSV_LINE_CASES.items()
    }


def test_quarantines_malformed_lines_and_keeps_extra_columns(spark):
    # Synthetic uploads with deliberately malformed lines.
    contents = {
        "a": 'Age,CustomerId,age\n7,C1,8\n\nshort\n"open,x,y\n,C2,9',
        "b": 'x,"y\n1,2\n',
    }
    uploads = Uploads.from_rows(
        create_df(
            spark,
            "landing_files",
            [{"path": p, "content": c} for p, c in contents.items()],
        )
    )
    assert {
        (r.path, r.line_no, r.reason, r.line) for r in uploads.quarantined().collect()
    } == {
        ("a", 4, "field_count", "short"),
        ("a", 5, "broken_quoting", '"open,x,y'),
        ("b", 2, "broken_header", "1,2"),
    }
    records = {
        r.line_no: (r.customerid, r.gender, r.extra_fields)
        for r in uploads.records().collect()
    }
    assert records == {2: ("C1", None, {"age": "7"}), 6: ("C2", None, {"age": None})}


@pytest.mark.parametrize("whole_bytes", [10**6, 300, 0])
def test_from_folder_matches_from_rows_for_whole_and_split_files(
    spark, odd, tmp_path, whole_bytes
):
    row_uploads = Uploads.from_rows(
        create_df(spark, "landing_files", odd["landing_files"])
    )
    write_uploads(tmp_path, odd["landing_files"])

    def normalize_rows(df):
        return rows(
            df.drop("landed_at").withColumn("path", substring_index("path", "/", -2))
        )

    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        folder_uploads = Uploads.from_folder(
            spark, str(tmp_path), whole_bytes=whole_bytes
        )
        assert_same_rows(
            normalize_rows(folder_uploads.records()),
            normalize_rows(row_uploads.records()),
        )
        assert_same_rows(
            normalize_rows(folder_uploads.quarantined()),
            normalize_rows(row_uploads.quarantined()),
        )
        assert_same_rows(
            rows(folder_uploads.detect_schema()), rows(row_uploads.detect_schema())
        )


def test_large_upload_is_parsed_in_parallel(spark):
    content = "customerid\r\n" + "".join(
        f"{line_no}\r\n" for line_no in range(2, 40_002)
    )
    records_df = Uploads.from_rows(
        create_df(spark, "landing_files", [{"path": "long", "content": content}])
    ).records()
    result = records_df.select(spark_partition_id(), "line_no", "customerid").collect()
    assert sorted((line_no, customer_id) for _, line_no, customer_id in result) == [
        (n, str(n)) for n in range(2, 40_002)
    ]
    assert len({partition_id for partition_id, _, _ in result}) >= min(
        2, get_parallelism(spark)
    )


def test_well_partitioned_uploads_are_not_repartitioned(spark, odd):
    uploads_df = create_df(spark, "landing_files", odd["landing_files"])
    records_df = Uploads.from_rows(
        checkpoint(uploads_df.repartition(2 * get_parallelism(spark)))
    ).records()
    assert_same_rows(rows(records_df), rows(Uploads.from_rows(uploads_df).records()))
    assert records_df.rdd.getNumPartitions() == 2 * get_parallelism(spark)


def test_parse_header_lowercases_unicode_names(spark):
    header_df = create_local_dataframe(
        spark, [(" CustomerID ,\u00c1REA",)], "line string"
    )
    assert header_df.select(parse_header(col("line"))).first()[0] == [
        "customerid",
        "\u00e1rea",
    ]


def test_rerun_loads_only_new_files_regardless_of_mtime(spark, tmp_path, database):
    inbox = tmp_path / "in box"

    def run():
        layer = ingest_uploads(
            spark, str(inbox), str(tmp_path / "raw layer"), database, "raw"
        )
        return layer, Counter(
            (r.customerid, r.load_no)
            for r in read_table(spark, database, "raw").collect()
        )

    write_uploads(
        inbox, [{"path": "day 1/a%20.csv", "content": "customerid\nC1\nC1\n"}]
    )
    assert run()[1] == {("C1", 1): 2}
    assert run()[0].loads() == [1]
    write_uploads(
        inbox, [{"path": "day 2/b.CSV", "content": "churn,customerid\nYes,C2\nbad\n"}]
    )
    os.utime(inbox / "day 2/b.CSV", (0, 0))
    layer, row_counts = run()
    assert row_counts == {("C1", 1): 2, ("C2", 2): 1}
    assert sorted(tuple(row)[1:] for row in layer.ledger().collect()) == [
        (1, 1, 1),
        (2, 0, 0),
    ]
    assert [row.line for row in layer.quarantine().collect()] == ["bad"]


def test_single_parse_returns_valid_and_quarantined_rows(spark, odd_dir):
    uploads = Uploads.open(spark, f"{odd_dir}/landing_files.parquet")
    parsed = rows(uploads.parsed())
    for expected_df, is_rejected in (
        (uploads.records(), False),
        (uploads.quarantined(), True),
    ):
        columns = expected_df.columns
        actual = [
            {name: row[name] for name in columns}
            for row in parsed
            if (row["reason"] is not None) == is_rejected
        ]
        assert actual and Counter(map(repr, actual)) == Counter(
            map(repr, rows(expected_df))
        )


def test_compacted_ledger_lists_all_files_without_reading_old_loads(spark, tmp_path):
    layer = RawLayer(spark, str(tmp_path), compact_every=2)
    uploads = [{"path": name, "content": "customerid\nC1\n"} for name in "abc"]
    for num_files in (1, 2, 3, 3):
        layer.load_new(
            partial(
                Uploads.from_rows,
                create_df(spark, "landing_files", uploads[:num_files]),
            )
        )
    assert layer.loads() == [1, 2, 3]
    assert sorted(map(tuple, layer.ledger().collect())) == [
        (name, 1, 0, 0) for name in "abc"
    ]
    assert not any("/load-1/" in path for path in layer.ledger().inputFiles())
    assert (layer.records().count(), layer.quarantine().count()) == (3, 0)


def test_crawler_registers_table_with_inferred_schema(
    spark, odd_dir, tmp_path, database
):
    crawl_uploads(
        spark,
        f"{odd_dir}/landing_files.parquet",
        str(tmp_path / "crawl"),
        database,
        "uploads",
    )
    dtypes = dict(read_table(spark, database, "uploads").dtypes)
    assert [dtypes[name] for name in ("age", "big", "real", "flag", "unused")] == [
        "bigint",
        "double",
        "double",
        "boolean",
        "string",
    ]
