"""Read and write WARC files compressed with a shared Zstandard dictionary.

Each archive starts with a skippable frame containing a dictionary trained on a sample of the records. Each
record is compressed as a separate frame, which allows random access by offset while the dictionary captures
content shared across pages. The layout follows "Zstandard Compression for WARC Files 1.0".
"""

from __future__ import annotations

import hashlib
import math
import struct
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    octet_length,
    sha2,
    substring,
    when,
)

from keepline.llm.tables import bounded_sample, materialize_table
from keepline.llm.workers import limit_arrow_batch_size
from keepline.sources import files

SUFFIX = ".warc.zst"
MIN_REVISIT_BYTES = 100
SAMPLE_RECORD_BYTES = 8192
COMPLETION_FILE = "_ARCHIVES.json"

# Values from the WARC 1.1 and Zstandard specifications.
DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE_MAGIC = 0x184D2A50
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisits/identical-payload-digest"

# A skippable frame starts with its magic number and its length.
_FRAME_HEADER = "<II"
_BLANK_LINE = b"\r\n\r\n"
_URI_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"
# Minimum number of samples required by the Zstandard dictionary trainer.
_LEAST_SAMPLES = 7
_READ_BYTES = 1 << 14
_BATCH_BYTES = 4 << 20
_RECORDS = pa.schema(
    [
        ("archive", pa.string()),
        ("offset", pa.int64()),
        ("record_type", pa.string()),
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("payload", pa.binary()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("refers_to", pa.int64()),
    ]
)
_RECORDS_DDL = (
    "archive string, offset long, record_type string, page_id long, url string, payload binary, "
    "payload_bytes long, payload_digest string, refers_to long"
)


def _format_record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}:{digest}>"


def _parse_page_id(record_id: str) -> int | None:
    raw_id = record_id.split(":")[2] if record_id.startswith("<urn:page:") else ""
    return int(raw_id) if raw_id else None


def format_record(page: dict, date: str) -> bytes:
    """Serialize a page as a response record, or a revisit if ``refers_to`` is set. Revisits keep the HTTP header."""
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['size']}\r\n\r\n"
    block = http_header.encode() + page["payload"]
    fields = {
        "WARC-Type": "response" if page["refers_to"] is None else "revisit",
        "WARC-Record-ID": _format_record_id(page["page_id"], page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", _URI_PUNCTUATION),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if page["refers_to"] is not None:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _format_record_id(page["refers_to"], page["digest"]),
        }
    warc_header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return warc_header.encode() + _BLANK_LINE + block + _BLANK_LINE


def _split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a message into header fields, keyed by lowercase name, and a body. The first line is skipped."""
    header, _, body = message.partition(_BLANK_LINE)
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, body


def parse_record(record: bytes) -> dict:
    """Parse a record into a row. For responses, recompute size and digest and verify any declared SHA-256 digest."""
    warc_headers, body = _split_header(record)
    http_headers, payload = _split_header(body[: int(warc_headers["content-length"])])
    declared_digest = warc_headers.get("warc-payload-digest", "")
    is_revisit = warc_headers["warc-type"] == "revisit"
    digest = (
        declared_digest.removeprefix("sha256:")
        if is_revisit
        else hashlib.sha256(payload).hexdigest()
    )
    if declared_digest.startswith("sha256:") and declared_digest != f"sha256:{digest}":
        raise ValueError(
            f"the payload of {warc_headers['warc-record-id']} doesn't match its digest"
        )
    return {
        "record_type": warc_headers["warc-type"],
        "page_id": _parse_page_id(warc_headers["warc-record-id"]),
        "url": warc_headers.get("warc-target-uri"),
        "payload": None if is_revisit else payload,
        "payload_bytes": (
            int(http_headers.get("content-length", 0)) if is_revisit else len(payload)
        ),
        "payload_digest": digest,
        "refers_to": _parse_page_id(warc_headers.get("warc-refers-to", "")),
    }


def pack_archives(
    records: Iterable[bytes], dictionary: bytes, level: int, archive_bytes: int
) -> Iterator[bytes]:
    """Compress each record as its own frame, rolling over to a new archive once ``archive_bytes`` is reached."""
    compression_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    compressor = zstandard.ZstdCompressor(level, compression_dict, write_checksum=True)
    dictionary_frame = (
        struct.pack(_FRAME_HEADER, DICTIONARY_MAGIC, len(dictionary)) + dictionary
        if dictionary
        else b""
    )
    frames = bytearray()
    for record in records:
        frames += compressor.compress(record)
        if len(dictionary_frame) + len(frames) >= archive_bytes:
            yield dictionary_frame + frames
            frames = bytearray()
    if frames:
        yield dictionary_frame + frames


def unpack_archive(archive: memoryview) -> Iterator[tuple[int, bytes]]:
    """Yield the frame offset and decompressed bytes of each record. Raise if the archive is corrupt or truncated."""
    decompressor = zstandard.ZstdDecompressor()
    position = 0
    while position < len(archive):
        magic, length = struct.unpack_from(_FRAME_HEADER, archive, position)
        if magic & ~0xF == SKIPPABLE_MAGIC:
            position += struct.calcsize(_FRAME_HEADER) + length
            if magic == DICTIONARY_MAGIC:
                dictionary = bytes(archive[position - length : position])
                if dictionary.startswith(zstandard.FRAME_HEADER):
                    dictionary = decompressor.decompressobj().decompress(dictionary)
                decompressor = zstandard.ZstdDecompressor(
                    zstandard.ZstdCompressionDict(dictionary)
                )
            continue
        decoder = decompressor.decompressobj()
        offset = position
        parts = []
        while not decoder.eof:
            if position == len(archive):
                raise ValueError("the archive ends inside a record")
            chunk = archive[position : position + _READ_BYTES]
            parts.append(decoder.decompress(chunk))
            position += len(chunk) - len(decoder.unused_data)
        yield offset, b"".join(parts)


def _with_revisits(pages: DataFrame) -> DataFrame:
    """Deduplicate payloads: point each duplicate's ``refers_to`` at the lowest page ID and clear its payload."""
    eligible_df = pages.filter(col("size") >= MIN_REVISIT_BYTES)
    digest_counts = eligible_df.groupBy("digest").agg(
        F.min("page_id").alias("first_id"), count("*").alias("copies")
    )
    duplicate_digests = materialize_table(
        digest_counts.filter(col("copies") > 1).drop("copies")
    )
    # Both join inputs are plain scans, so AQE can split partitions skewed by a very common digest.
    joined_df = pages.join(duplicate_digests.for_join(row_bytes=128), "digest", "left")
    refers_to = when(~col("page_id").eqNullSafe(col("first_id")), col("first_id"))
    payload = when(refers_to.isNull(), col("payload")).otherwise(lit(b""))
    return joined_df.withColumns({"refers_to": refers_to, "payload": payload}).drop(
        "first_id"
    )


def train_dictionary(
    pages: DataFrame, date: str, sample_records: int, dictionary_bytes: int
) -> bytes:
    """Train a dictionary on the head and tail of each sampled record. Return empty bytes only for empty input."""
    half_size = SAMPLE_RECORD_BYTES // 2
    payload = col("payload")
    head_and_tail = concat(
        substring(payload, 1, half_size), substring(payload, -half_size, half_size)
    )
    truncated_cols = {
        "payload": when(col("size") > 2 * half_size, head_and_tail).otherwise(payload),
        "url": substring("url", 1, 256),
    }
    sample = bounded_sample(
        pages.withColumns(truncated_cols), sample_records, F.struct("page_id", "url")
    ).collect()
    records = sorted(
        format_record({**page.asDict(), "refers_to": None}, date) for page in sample
    )
    if not records:
        return b""
    training_samples = records * math.ceil(_LEAST_SAMPLES / len(records))
    return zstandard.train_dictionary(
        dictionary_bytes, training_samples, k=1024, d=8
    ).as_bytes()


def _name_archives(spark: SparkSession, folder: str) -> None:
    """Rename the non-empty ``.txt`` part files from Spark's text writer to use the archive suffix."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    file_system = hadoop_path(folder).getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )
    for status in file_system.listStatus(hadoop_path(folder)):
        name = status.getPath().getName()
        if name.endswith(".txt") and status.getLen():
            if not file_system.rename(
                status.getPath(),
                hadoop_path(folder, name.removesuffix(".txt") + SUFFIX),
            ):
                raise OSError(f"could not rename {name} in {folder}")


def _list_archive_files(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, dict[str, int]]:
    """Return a DataFrame of a folder's archives, plus their count and total size, without opening the files."""
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(folder)
    )
    totals_df = files_df.agg(
        count("*").alias("archives"), coalesce(F.sum("length"), lit(0)).alias("bytes")
    )
    return files_df, totals_df.first().asDict()


def write_archives(
    pages: DataFrame,
    folder: str,
    date: datetime | None = None,
    level: int = 6,
    archive_bytes: int = 16 << 20,
    sample_records: int = 1_000,
    dictionary_bytes: int = 110 << 10,
) -> None:
    """Write one record per (page_id, url, html) row to ``*.warc.zst`` files in a new folder.

    Identical payloads of at least ``MIN_REVISIT_BYTES`` are deduplicated: pages with the lowest ID become
    response records and the rest become revisit records that reference them. A page with a null ID is never
    referenced. Null html becomes an empty payload, a null or empty URL becomes ``about:blank``, and invalid URI
    characters are percent-encoded. Duplicate rows produce duplicate records, extra columns are ignored, and
    empty input produces no archives.

    The dictionary is trained on at most ``sample_records`` records, with payloads truncated to
    ``SAMPLE_RECORD_BYTES``. The ``COMPLETION_FILE`` manifest is written last and marks the output as complete.
    """
    limit_arrow_batch_size(pages.sparkSession)
    timestamp = (
        (date or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = coalesce(col("html"), lit("")).cast("binary")
    payloads_df = pages.select(
        col("page_id").cast("long"), "url", payload.alias("payload")
    ).withColumns({"size": octet_length("payload"), "digest": sha2("payload", 256)})
    dictionary = train_dictionary(
        payloads_df, timestamp, sample_records, dictionary_bytes
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            format_record(page, timestamp)
            for batch in batches
            for page in batch.to_pylist()
        )
        for archive in pack_archives(records, dictionary, level, archive_bytes):
            yield pa.record_batch({"archive": pa.array([archive], pa.binary())})

    # Spark's text writer copies bytes unchanged to any file system and commits each task exactly once. It requires
    # a line separator after each row, so use an empty skippable frame, which all Zstandard readers ignore.
    archives_df = (
        _with_revisits(payloads_df)
        .mapInArrow(pack_partition, "archive binary")
        .select(col("archive").cast("string"))
    )
    separator = struct.pack(_FRAME_HEADER, SKIPPABLE_MAGIC, 0).decode("ascii")
    archives_df.write.option("maxRecordsPerFile", 1).text(
        folder, compression="none", lineSep=separator
    )
    _name_archives(pages.sparkSession, folder)
    files.write_json(
        pages.sparkSession,
        f"{folder}/{COMPLETION_FILE}",
        _list_archive_files(pages.sparkSession, folder)[1],
    )


def read_archives(
    spark: SparkSession, folder: str, require_complete: bool = True
) -> DataFrame:
    """Read a folder's archives into one row per record, including the file path and offset for random access.

    Revisit records have a null ``payload`` but carry the size and digest of the referenced payload. Raises
    ``OSError`` if the write was interrupted or archives have since been added or removed. Set
    ``require_complete=False`` to read archives written by other tools.
    """
    limit_arrow_batch_size(spark)
    archives_df, actual_totals = _list_archive_files(spark, folder)
    if require_complete:
        manifest_path = f"{folder}/{COMPLETION_FILE}"
        expected_totals = (
            files.read_json(spark, manifest_path)
            if files.exists(spark, manifest_path)
            else None
        )
        if actual_totals != expected_totals:
            raise OSError(
                f"{folder} is not a complete set of archives: it holds {actual_totals}, and records {expected_totals}"
            )

    def unpack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for path, content in (
            file for batch in batches for file in zip(batch["path"], batch["content"])
        ):
            for offset, record in unpack_archive(memoryview(content.as_buffer())):
                rows.append(
                    {"archive": path.as_py(), "offset": offset, **parse_record(record)}
                )
                buffered_bytes += len(record)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORDS)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORDS)

    return archives_df.select("path", "content").mapInArrow(
        unpack_partition, _RECORDS_DDL
    )
