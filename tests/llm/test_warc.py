from __future__ import annotations

import hashlib
import struct
from collections import Counter
from unittest import mock

import pytest
import zstandard
from pyspark.sql.functions import lit

from keepline.llm import queries, warc
from keepline.session import create_local_dataframe
from tests.support import data_folder

PAGE_SCHEMA = "page_id long, url string, html string"


def expected_summary(page_id, html, refers_to=None) -> tuple:
    payload = (html or "").encode()
    record_type = "response" if refers_to is None else "revisit"
    return (
        page_id,
        len(payload),
        hashlib.sha256(payload).hexdigest(),
        record_type,
        refers_to,
    )


def test_records_decompress_independently_with_embedded_dictionary(spark, tmp_path):
    pages = queries.read_table(spark, data_folder("sf0.01"), "pages")
    warc.write_archives(pages, str(tmp_path / "out"), archive_bytes=200_000)
    records = warc.read_archives(spark, str(tmp_path / "out")).collect()
    assert {(r.page_id, r.payload.decode()) for r in records} == {
        (page.page_id, page.html) for page in pages.collect()
    }
    archives = {
        path.name: path.read_bytes() for path in (tmp_path / "out").glob("*.warc.zst")
    }
    assert len(archives) > 1
    size_with_dict = size_without_dict = 0
    for record in records[:40]:
        archive = archives[record.archive.rpartition("/")[2]]
        magic, dict_size = struct.unpack_from("<II", archive)
        assert magic == 0x184D2A5D
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(archive[8 : 8 + dict_size])
        ).decompressobj()
        raw_record = decompressor.decompress(archive[record.offset :])
        assert raw_record.startswith(b"WARC/1.1\r\n") and raw_record.endswith(
            record.payload + b"\r\n\r\n"
        )
        size_with_dict += len(archive) - record.offset - len(decompressor.unused_data)
        size_without_dict += len(zstandard.compress(raw_record, 6))
    assert size_with_dict < 0.8 * size_without_dict


def test_handles_revisits_edge_cases_duplicates_large_pages_and_column_collisions(
    spark, tmp_path
):
    # Synthetic pages: one payload mimics a WARC record, and one URL attempts header injection.
    large = "é" * 50
    small = "x" * 99
    fake_record = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0"
    cases = [
        (9, large, -3),
        (-3, large, None),
        (9, large, -3),
        (None, large, -3),
        (4, small, None),
        (5, small, None),
    ]
    cases += [
        (6, None, None),
        (7, "", None),
        (8, fake_record, None),
        (10, "long " * 1_000_000, None),
    ]
    rows = [
        (page_id, None if page_id == 4 else "http://a/é\r\nWARC-Type: x", html)
        for page_id, html, _ in cases
    ]
    pages = create_local_dataframe(spark, rows, PAGE_SCHEMA).withColumns(
        {"digest": lit(1), "refers_to": lit(2)}
    )
    warc.write_archives(pages, str(tmp_path / "out"))
    records = warc.read_archives(spark, str(tmp_path / "out"))
    actual = records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        expected_summary(*case) for case in cases
    )
    urls = {row.url for row in records.select("url").collect()}
    assert urls == {"about:blank", "http://a/%C3%A9%0D%0AWARC-Type:%20x"}


def test_empty_input(spark, tmp_path):
    warc.write_archives(
        create_local_dataframe(spark, [], PAGE_SCHEMA), str(tmp_path / "out")
    )
    assert warc.read_archives(spark, str(tmp_path / "out")).count() == 0


def test_dictionary_is_written_for_single_empty_page(spark, tmp_path):
    warc.write_archives(
        create_local_dataframe(spark, [(1, None, None)], PAGE_SCHEMA),
        str(tmp_path / "out"),
    )
    [archive] = (tmp_path / "out").glob("*.warc.zst")
    assert struct.unpack_from("<I", archive.read_bytes()) == (warc.DICTIONARY_MAGIC,)
    assert warc.read_archives(spark, str(tmp_path / "out")).count() == 1


def test_rejects_incomplete_or_modified_directory(spark, tmp_path):
    pages = create_local_dataframe(spark, [(1, "u", "text")], PAGE_SCHEMA)
    with mock.patch.object(
        warc, "_name_archives", side_effect=KeyboardInterrupt
    ), pytest.raises(KeyboardInterrupt):
        warc.write_archives(pages, str(tmp_path / "stopped"))
    warc.write_archives(pages, str(tmp_path / "changed"))
    [archive] = (tmp_path / "changed").glob("*.warc.zst")
    archive.with_name("copy.warc.zst").write_bytes(archive.read_bytes())
    for name in ("stopped", "changed"):
        with pytest.raises(OSError, match="not a complete set"):
            warc.read_archives(spark, str(tmp_path / name))
    assert (
        warc.read_archives(
            spark, str(tmp_path / "changed"), require_complete=False
        ).count()
        == 2
    )


def test_raises_on_digest_mismatch_or_truncated_archive():
    page = {
        "page_id": 1,
        "url": "u",
        "payload": b"text",
        "size": 4,
        "digest": "0" * 64,
        "refers_to": None,
    }
    record = warc.format_record(page, "2025-01-01T00:00:00Z")
    with pytest.raises(ValueError, match="digest"):
        warc.parse_record(record)
    with pytest.raises(ValueError, match="ends inside"):
        list(
            warc.unpack_archive(
                memoryview(next(warc.pack_archives([record], b"", 3, 1))[:-3])
            )
        )
