"""Word shingle sets, and a prefilter that rules out sets with too many exclusive shingles to have a near-duplicate."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from keepline.llm.workers import (
    limit_arrow_batch_size,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    release_memory,
)

SHINGLE_SET_SCHEMA = (
    "struct<digest: struct<high: long, low: long>, n: int, shingles: array<long>>"
)
BITMAP_WORDS = 32

_MULTIPLE_OWNERS = 0
_POSTINGS_PER_BUCKET = 1_000_000
_MIN_BUCKETS = 64
_BYTES_PER_BATCH = 1 << 18
_LOWER_CASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer in place."""
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    values ^= values >> np.uint64(31)
    return values


def _word_hashes(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word and the word count of each text."""
    in_word = _IS_WORD_BYTE[data]
    prev_in_word = np.concatenate([[False], in_word])
    prev_in_word[offsets] = False
    is_word_start = in_word & ~prev_in_word[:-1]
    word_starts = np.flatnonzero(is_word_start[in_word])
    word_bytes = _LOWER_CASE_TABLE[data[in_word]]
    byte_positions = concat_ranges(
        np.ones_like(word_starts), np.diff(word_starts, append=len(word_bytes))
    )
    hashes = np.add.reduceat(
        _splitmix64((byte_positions << 8 | word_bytes).view(np.uint64)), word_starts
    )
    return _splitmix64(hashes), np.diff(
        np.searchsorted(np.flatnonzero(is_word_start), offsets)
    )


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``width`` words as sorted 64-bit hashes.

    Texts are split on ASCII whitespace, and A-Z are lowercased. A text with fewer than ``width`` words produces
    one shingle, and a text with no words produces none.
    """
    data, offsets = flatten_bytes(texts)
    multipliers = _splitmix64(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    batch_bounds = np.unique(
        [
            0,
            *np.searchsorted(offsets, range(0, len(data), _BYTES_PER_BATCH)),
            len(texts),
        ]
    )
    sets = []
    for lo, hi in zip(batch_bounds, batch_bounds[1:]):
        word_hashes, counts = _word_hashes(
            data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo]
        )
        # Zero padding keeps shingles from spanning two texts and completes the shingles of short texts.
        starts = lengths_to_offsets(counts + width)
        padded = np.zeros(starts[-1] + width, np.uint64)
        padded[concat_ranges(starts[:-1], counts)] = word_hashes
        hashes = _splitmix64(
            sum(
                padded[i : i + starts[-1]] * multiplier
                for i, multiplier in enumerate(multipliers)
            )
        )
        for start, count in zip(
            starts.tolist(),
            np.minimum(counts, np.maximum(counts - width + 1, 1)).tolist(),
        ):
            sorted_hashes = np.sort(hashes[start : start + count])
            sets.append(
                np.concatenate(
                    [
                        sorted_hashes[:1],
                        sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
                    ]
                )
            )
    return sets


def _flatten_sets(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate([np.zeros(0, np.uint64), *sets]), lengths_to_offsets(
        [len(shingles) for shingles in sets]
    )


def _segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment delimited by ``offsets``, wrapping on 64-bit overflow."""
    return np.diff(
        np.concatenate([np.zeros(1, np.uint64), values.cumsum()])[offsets]
    ).view(np.int64)


def describe_sets(texts: pa.Array, width: int, with_shingles: bool) -> pa.Array:
    """Return a ``SHINGLE_SET_SCHEMA`` struct per text: a 128-bit digest, the set size and, optionally, the shingles."""
    shingles, offsets = _flatten_sets(shingle_sets(texts, width))
    digest_halves = [
        pa.array(_segment_sums(shingles, offsets)),
        pa.array(_segment_sums(_splitmix64(shingles.copy()), offsets)),
    ]
    list_offsets = (offsets * with_shingles).astype(np.int32)
    fields = {
        "digest": pa.StructArray.from_arrays(digest_halves, ["high", "low"]),
        "n": pa.array(np.diff(offsets), pa.int32()),
        "shingles": pa.ListArray.from_arrays(
            list_offsets, shingles[: list_offsets[-1]].view(np.int64)
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def parity_bitmaps(sets: pa.Array) -> pa.Array:
    """Build a bitmap of ``BITMAP_WORDS`` 64-bit words for each set by toggling one bit per shingle.

    Shared shingles cancel out, so the Hamming distance of two bitmaps is at most their sets' symmetric difference size.
    """
    shingles = sets.flatten().to_numpy()
    set_indices = np.repeat(np.arange(len(sets)), sets.value_lengths().to_numpy())
    bitmaps = np.zeros((len(sets), BITMAP_WORDS), np.int64)
    np.bitwise_xor.at(
        bitmaps, (set_indices, (shingles >> 6) % BITMAP_WORDS), 1 << (shingles & 63)
    )
    return pa.ListArray.from_arrays(
        np.arange(len(sets) + 1, dtype=np.int32) * BITMAP_WORDS, bitmaps.ravel()
    )


def _resolve_shingle_owners(
    shingles: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct shingle, in input order, and its owner (``_MULTIPLE_OWNERS`` if it has several)."""
    order = shingles.argsort()
    starts = np.flatnonzero(np.concatenate([[True], np.diff(shingles[order]) != 0]))
    min_owners, max_owners = (
        ufunc.reduceat(owners[order], starts) for ufunc in (np.minimum, np.maximum)
    )
    resolved_owners = owners.copy()
    resolved_owners[order[starts]] = np.where(
        min_owners == max_owners, min_owners, _MULTIPLE_OWNERS
    )
    indices = np.sort(order[starts])
    return indices, resolved_owners[indices]


def count_exclusive_shingles(
    texts: DataFrame, width: int, sample_fraction: float, total_shingles: int
) -> DataFrame:
    """Return partial ``private`` counts whose sum per ``owner`` is a lower bound on the shingles exclusive to that set.

    An owner is the high 64 bits of a set's digest. Every document is scanned, but only shingles in the lowest
    ``sample_fraction`` of the hash range are counted. They are shuffled as 32-bit values in packed rows, and
    a collision can only lower the bound. Shingles are deduplicated within each batch, so even a passage or text
    that makes up a third of the corpus doesn't create a hot bucket.
    """
    limit_arrow_batch_size(texts.sparkSession)
    num_buckets = max(
        _MIN_BUCKETS, int(total_shingles * sample_fraction / _POSTINGS_PER_BUCKET)
    )
    max_hash = np.uint64(min(int(sample_fraction * 2**64), 2**64 - 1))

    def partition_postings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            release_memory()
            shingles, offsets = _flatten_sets(shingle_sets(batch[0], width))
            in_sample = shingles <= max_hash
            if not in_sample.any():
                continue
            shingles, owners = (
                shingles[in_sample],
                np.repeat(_segment_sums(shingles, offsets), np.diff(offsets))[
                    in_sample
                ],
            )
            indices, owners = _resolve_shingle_owners(shingles, owners)
            bucket_ids = (
                (shingles[indices] >> np.uint64(32)) % np.uint64(num_buckets)
            ).astype(np.int32)
            order = bucket_ids.argsort(kind="stable")
            unique_bucket_ids, starts = np.unique(bucket_ids[order], return_index=True)
            columns = {
                "shingles": shingles[indices][order].astype(np.uint32),
                "owners": owners[order],
            }
            packed = {
                name: [chunk.tobytes() for chunk in np.split(arr, starts[1:])]
                for name, arr in columns.items()
            }
            yield pa.record_batch({"bucket": unique_bucket_ids, **packed})

    def count_by_owner(bucket: pa.Table) -> pa.Table:
        release_memory()
        shingles, owners = (
            flatten_bytes(bucket[name].combine_chunks())[0]
            for name in ("shingles", "owners")
        )
        _, resolved_owners = _resolve_shingle_owners(
            shingles.view(np.uint32), owners.view(np.int64)
        )
        owners, counts = np.unique(
            resolved_owners[resolved_owners != _MULTIPLE_OWNERS], return_counts=True
        )
        return pa.table({"owner": owners, "private": counts})

    postings_df = texts.mapInArrow(
        partition_postings, "bucket int, shingles binary, owners binary"
    )
    return postings_df.groupBy("bucket").applyInArrow(
        count_by_owner, "owner long, private long"
    )
