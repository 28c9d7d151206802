"""Tests for large CSV extracts and file manifests. All data is synthetic, and some is deliberately malformed."""

from __future__ import annotations

import csv
import gzip
import io
import random
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from keepline.plans.ingest import register_extract
from keepline.session import settings
from keepline.sources import extracts, lake, manifest
from keepline.sources.uploads import Uploads, read_listing, fingerprint_uploads
from keepline.sources.versions import fingerprint_files
from tests.support import explain_plan, write_uploads

SPLIT_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"
SPLIT_READ_CONF = {
    extracts.WHOLE_FILE_BYTES_KEY: "0",
    SPLIT_BYTES_SETTING: "2000",
    "spark.sql.files.openCostInBytes": "1",
}
HEADER = ["CustomerId", "Calls", "A note"]


def as_csv(records: list, **dialect) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows([HEADER, *records])
    return buffer.getvalue()


def test_split_read_matches_whole_file_records_and_schema(spark, tmp_path):
    rng = random.Random(6)
    fragments = [
        "\n",
        "\r\n",
        '"',
        '""',
        ",",
        "é",
        "text ",
        "007,1,looks like a record\n",
        ",".join(HEADER) + "\n",
    ]
    records = [
        [f"{n:04}", n, "".join(rng.choices(fragments, k=rng.randint(0, 6)))]
        for n in range(900)
    ]
    records[50][2] = "a field that spans whole splits\n" * 200
    (tmp_path / "a.csv").write_bytes(
        ("\ufeff" + as_csv(records[:600]) + "\r\n").encode()
    )
    (tmp_path / "b.csv").write_bytes(
        as_csv(records[600:880], lineterminator="\n", quoting=csv.QUOTE_ALL)[
            :-1
        ].encode()
    )
    (tmp_path / "c.csv.gz").write_bytes(gzip.compress(as_csv(records[880:]).encode()))
    (tmp_path / "d.csv").write_text(as_csv([]))

    whole_file_df = lake.ingest_raw(spark, str(tmp_path))
    with settings(spark, SPLIT_READ_CONF):
        split_df = lake.ingest_raw(spark, str(tmp_path))
    # Each file's line terminator is normalized to LF, even inside quoted fields.
    expected = [
        (key, n, (note if 600 <= n < 880 else note.replace("\r\n", "\n")) or None)
        for key, n, note in records
    ]
    assert (
        split_df.dtypes
        == whole_file_df.dtypes
        == [("customerid", "string"), ("calls", "int"), ("a note", "string")]
    )
    assert sorted(split_df.collect()) == sorted(whole_file_df.collect()) == expected


def test_large_registered_extract_is_read_into_balanced_partitions_without_shuffle(
    spark, tmp_path, database
):
    records = [[f"{n:05}", 1, 'say "hi", twice'] for n in range(2_000)]
    write_uploads(tmp_path, [{"path": "in/a.csv", "content": as_csv(records)}])
    with settings(spark, {**SPLIT_READ_CONF, SPLIT_BYTES_SETTING: "2902"}):
        register_extract(spark, str(tmp_path / "in"), database, "raw")
        raw_df = lake.read_table(spark, database, "raw")
        actual = raw_df.select(spark_partition_id(), "*").collect()
    partition_sizes = Counter(row[0] for row in actual).values()
    assert (
        sorted(list(row[1:]) for row in actual) == records
        and len(partition_sizes) >= 20
        and max(partition_sizes) - min(partition_sizes) <= 3
    )
    assert "hashpartitioning" not in explain_plan(
        raw_df
    ) and "Python" not in explain_plan(raw_df)


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        ('a,b\n1,"left open\n2,x\n', "broken quoting"),
        ('a,b\n1,5" nail\n2,x\n3,7" nail\n', "broken quoting"),
        ("b,a\n1,2\n", "header differs"),
        ("a,b\n1,2,3\n", "(?i)malformed"),
    ],
)
def test_malformed_extract_raises_instead_of_merging_records(
    spark, tmp_path, content, complaint
):
    (tmp_path / "a.csv").write_text(content)
    with settings(spark, SPLIT_READ_CONF), pytest.raises(Exception, match=complaint):
        lake.ingest_raw(spark, str(tmp_path), schema="a int, b string").collect()


def test_file_paths_are_not_collected_to_python_or_inlined_in_plan(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(ClassicDataFrame, "inputFiles", None)
    monkeypatch.setattr(manifest, "PATHS_PER_TASK", 2)
    file_sizes = {
        "a+b [1].csv": 3,
        "empty.csv": 0,
        "x/c%20.csv": 1,
        "x/d.csv": 2,
        "x/e.csv": 2,
    }
    write_uploads(
        tmp_path,
        [{"path": path, "content": "x" * size} for path, size in file_sizes.items()],
    )
    listing_df = read_listing(spark, str(tmp_path))
    file_metadata = sorted(manifest.describe(listing_df).collect())
    assert [row.size for row in file_metadata] == list(file_sizes.values())
    assert (
        sorted(manifest.describe(manifest.scan_source_files(listing_df)).collect())
        == file_metadata
    )
    assert manifest.list_file_paths(listing_df).rdd.getNumPartitions() == 3
    assert "LocalTableScan" not in explain_plan(
        Uploads.from_folder(spark, str(tmp_path)).paths
    )

    def compute_fingerprints() -> set[str]:
        return {
            fingerprint_uploads(spark, str(tmp_path)),
            fingerprint_files(read_listing(spark, str(tmp_path))),
        }

    fingerprints_before = compute_fingerprints()
    assert compute_fingerprints() == fingerprints_before
    (tmp_path / "empty.csv").write_text("now filled")
    assert compute_fingerprints().isdisjoint(fingerprints_before)
