"""Byte-level BPE encoding and decoding.

Texts are split into pre-tokens. The distinct pre-tokens in a batch are bucketed by length into padded
matrices, and each iteration merges the leftmost lowest-rank pair in every row. No shuffle is required.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from keepline.llm.tables import make_temp_column_names
from keepline.llm.workers import (
    make_arrow_udf,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    iter_slices,
)

# The pre-tokenization pattern that the rank files were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANK_FILE = "byte_bpe_multi_50k.tiktoken"

NO_MERGE = np.iinfo(np.int32).max
BUCKET_WIDTHS = (4, 6, 8, 12, 16, 24, 32, 64, 128, 256)
_MAX_MATRIX_CELLS = 1 << 17
_PRETOKENS_PER_BATCH = 1 << 16
_BYTES_PER_BATCH = 1 << 20
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class MergeTable:
    """An open-addressing hash table mapping a pair of adjacent token ids to the merged id, which is also its rank."""

    keys: np.ndarray
    merged: np.ndarray

    @classmethod
    def of(cls, left: np.ndarray, right: np.ndarray, merged: np.ndarray) -> MergeTable:
        """Build a table with a load factor of at most 0.25, bulk-inserting all pairs."""
        capacity = 1 << (4 * len(merged) + 1).bit_length()
        table = cls(
            np.full(capacity, -1, np.int64), np.full(capacity, NO_MERGE, np.int32)
        )
        keys, slots = table._home(left, right)
        while len(keys):
            is_empty = table.keys[slots] < 0
            table.keys[slots[is_empty]] = keys[is_empty]
            is_inserted = table.keys[slots] == keys
            table.merged[slots[is_inserted]] = merged[is_inserted]
            keys = keys[~is_inserted]
            merged = merged[~is_inserted]
            slots = (slots[~is_inserted] + 1) % capacity
        return table

    def _home(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = (left.astype(np.int64) << 31 | right).ravel()
        shift = np.uint64(65 - len(self.keys).bit_length())
        return keys, (keys.view(np.uint64) * _GOLDEN_RATIO >> shift).view(np.int64)

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token id for each pair, or ``NO_MERGE`` if there is none."""
        keys, slots = self._home(left, right)
        pending = np.arange(len(keys))
        while len(pending):
            slot_keys = self.keys[slots[pending]]
            pending = pending[(slot_keys != keys[pending]) & (slot_keys >= 0)]
            slots[pending] = (slots[pending] + 1) % len(self.keys)
        return self.merged[slots].reshape(left.shape)

    @cached_property
    def as_dict(self) -> dict[int, int]:
        """The table as a dict for single-pair lookups, built lazily when a task first needs it."""
        is_occupied = self.keys >= 0
        return dict(
            zip(self.keys[is_occupied].tolist(), self.merged[is_occupied].tolist())
        )


@dataclass(frozen=True)
class Tokenizer:
    """A byte-level BPE tokenizer with no special tokens. Each token's id is also its merge rank."""

    tokens: pa.Array
    byte_ids: np.ndarray
    pairs: MergeTable
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_ranks(
        cls, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> Tokenizer:
        """Build a tokenizer from a mapping of token bytes to ranks, which must include all 256 single-byte tokens."""
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        tokens: list[bytes | None] = [None] * (max(ranks.values()) + 1)
        merges = []
        for token, rank in ranks.items():
            tokens[rank] = token
            splits = ((token[:i], token[i:]) for i in range(1, len(token)))
            merges += [
                (ranks[left], ranks[right], rank)
                for left, right in splits
                if left in ranks and right in ranks
            ]
        byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
        merge_table = MergeTable.of(*np.array(merges, np.int32).reshape(-1, 3).T)
        return cls(pa.array(tokens, pa.large_binary()), byte_ids, merge_table, pattern)

    @classmethod
    def load(cls, path: str | None = None, pattern: str = SPLIT_PATTERN) -> Tokenizer:
        """Load a local file of base64 tokens and ranks. Defaults to the multilingual file in ``$TOKENIZER_DIR``."""
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE), "rb"
        ) as rank_file:
            fields = (line.split() for line in rank_file if line.strip())
            return cls.from_ranks(
                {base64.b64decode(token): int(rank) for token, rank in fields}, pattern
            )

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        text_offsets, pretoken_indices, unique_pretokens = self._split(texts)
        ids, starts, counts = self._encode_pieces(unique_pretokens)
        counts, starts = counts[pretoken_indices], starts[pretoken_indices]
        chunks = [
            ids[concat_ranges(starts[batch], counts[batch])]
            for batch in iter_slices(len(counts), _PRETOKENS_PER_BATCH)
        ]
        flat_ids = np.concatenate([ids[:0], *chunks])
        return pa.ListArray.from_arrays(
            lengths_to_offsets(counts)[text_offsets].astype(np.int32), flat_ids
        )

    def count(self, texts: Sequence[str]) -> np.ndarray:
        """Count the tokens in each text."""
        text_offsets, pretoken_indices, unique_pretokens = self._split(texts)
        return np.diff(
            lengths_to_offsets(
                self._encode_pieces(unique_pretokens)[2][pretoken_indices]
            )[text_offsets]
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes. Null lists and null or unknown ids produce no bytes."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        masked_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(self.tokens)))
        data, token_offsets = flatten_bytes(self.tokens.take(masked_ids))
        offsets = token_offsets[
            lengths_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        ]
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        return pa.Array.from_buffers(pa.large_binary(), len(id_lists), buffers).cast(
            pa.binary()
        )

    def _split(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Pre-tokenize texts, returning per-text offsets, each pre-token's dictionary index and the dictionary."""
        matches = map(regex.compile(self.pattern).findall, texts)
        pretokens = pa.array(matches, pa.list_(pa.string()), size=len(texts))
        encoded = pretokens.values.dictionary_encode()
        return (
            pretokens.offsets.to_numpy(),
            encoded.indices.to_numpy(),
            encoded.dictionary.cast(pa.large_binary()),
        )

    def _encode_pieces(
        self, pretokens: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode pre-tokens, returning a flat id array and each pre-token's start offset and token count."""
        data, offsets = flatten_bytes(pretokens)
        ids = self.byte_ids[data]
        starts = offsets[:-1]
        counts = np.diff(offsets)
        # A pre-token found in the vocabulary maps directly to that token, even if merging would give other ids.
        vocab_ids = (
            pc.index_in(pretokens, value_set=self.tokens).fill_null(-1).to_numpy()
        )
        ids[starts[vocab_ids >= 0]], counts[vocab_ids >= 0] = (
            vocab_ids[vocab_ids >= 0],
            1,
        )

        buckets = np.where(counts > 1, np.searchsorted(BUCKET_WIDTHS, counts), -1)
        for bucket, width in enumerate(BUCKET_WIDTHS):
            bucket_rows = np.flatnonzero(buckets == bucket)
            for batch in iter_slices(len(bucket_rows), _MAX_MATRIX_CELLS // width):
                rows = bucket_rows[batch]
                matrix = np.full((len(rows), width), NO_MERGE, np.int32)
                matrix[np.arange(width) < counts[rows, None]] = ids[
                    concat_ranges(starts[rows], counts[rows])
                ]
                for finished_indices, merged in merge_rows(matrix, self.pairs):
                    finished_rows = rows[finished_indices]
                    is_token = merged != NO_MERGE
                    counts[finished_rows] = is_token.sum(axis=1)
                    ids[concat_ranges(starts[finished_rows], counts[finished_rows])] = (
                        merged[is_token]
                    )

        for row in np.flatnonzero(buckets == len(BUCKET_WIDTHS)):
            merged = merge_long_row(
                ids[starts[row] : starts[row] + counts[row]].tolist(),
                self.pairs.as_dict,
            )
            ids[starts[row] : starts[row] + len(merged)], counts[row] = merged, len(
                merged
            )
        return ids, starts, counts


def merge_rows(
    matrix: np.ndarray, merge_table: MergeTable
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Apply all BPE merges to each ``NO_MERGE``-padded row of ids, yielding ``(row_indices, rows)`` as rows finish."""
    ranks = np.full_like(matrix, NO_MERGE)
    ranks[:, :-1] = merge_table.lookup(matrix[:, :-1], matrix[:, 1:])
    row_indices = np.arange(len(matrix))
    while len(row_indices):
        pos = ranks.argmin(axis=1)
        merged = ranks[np.arange(len(pos)), pos]
        active = merged != NO_MERGE
        if not active.all():
            yield row_indices[~active], matrix[~active]
            row_indices, matrix, ranks, pos, merged = (
                arr[active] for arr in (row_indices, matrix, ranks, pos, merged)
            )
        rows = np.arange(len(pos))
        width = matrix.shape[1] - 1
        # Every active row loses one id, so the matrix shrinks by one column. Only two ranks per row change.
        before_merge = np.arange(width) < pos[:, None]
        matrix = np.where(before_merge, matrix[:, :-1], matrix[:, 1:])
        ranks = np.where(before_merge, ranks[:, :-1], ranks[:, 1:])
        matrix[rows, pos] = merged
        left, right = rows[pos > 0], rows[pos + 1 < width]
        ranks[left, pos[left] - 1] = merge_table.lookup(
            matrix[left, pos[left] - 1], merged[left]
        )
        ranks[right, pos[right]] = merge_table.lookup(
            merged[right], matrix[right, pos[right] + 1]
        )


def merge_long_row(ids: list[int], merges: dict[int, int]) -> list[int]:
    """Apply BPE merges to a pre-token longer than the widest bucket.

    Uses a min-heap, because the one-merge-per-iteration approach of :func:`merge_rows` would take quadratic time.
    """
    size = len(ids)
    ids = [*ids, NO_MERGE]
    next_pos = list(range(1, size + 2))
    prev_pos = list(range(-1, size))

    def rank_at(pos: int) -> int:
        return merges.get(ids[pos] << 31 | ids[next_pos[pos]], NO_MERGE)

    heap = sorted(rank_at(pos) << 32 | pos for pos in range(size))
    while heap:
        rank, pos = divmod(heapq.heappop(heap), 1 << 32)
        if rank == NO_MERGE:
            break
        if rank == rank_at(pos):
            right_pos = next_pos[pos]
            ids[pos], ids[right_pos] = rank, NO_MERGE
            next_pos[pos] = next_pos[right_pos]
            prev_pos[next_pos[pos]] = pos
            for changed_pos in (prev_pos[pos], pos):
                if changed_pos >= 0:
                    heapq.heappush(heap, rank_at(changed_pos) << 32 | changed_pos)
    return [token for token in ids if token != NO_MERGE]


def encode(
    docs: DataFrame,
    tokenizer: Tokenizer,
    text_col: str = "text",
    ids_col: str = "token_ids",
) -> DataFrame:
    """Tokenize ``text_col`` into ``ids_col`` without truncation, replacing any existing column of that name.

    Null and empty texts produce no ids, and special-token strings are encoded as ordinary text. All rows
    are kept, including duplicates, and empty input returns an empty DataFrame.
    """
    encode_udf = make_arrow_udf(
        docs.sparkSession,
        lambda texts: tokenizer.encode(texts.to_pylist()),
        "array<int>",
    )
    return docs.withColumn(ids_col, encode_udf(coalesce(col(text_col), lit(""))))


def decode(
    docs: DataFrame,
    tokenizer: Tokenizer,
    ids_col: str = "token_ids",
    bytes_col: str = "decoded",
) -> DataFrame:
    """Decode ``ids_col`` into ``bytes_col``, replacing any existing column of that name.

    Null lists and null or unknown ids produce no bytes. The result is binary because an arbitrary id
    sequence can end in the middle of a multibyte character.
    """
    return docs.withColumn(
        bytes_col,
        make_arrow_udf(docs.sparkSession, tokenizer.decode, "binary")(col(ids_col)),
    )


def encode_and_decode(
    docs: DataFrame,
    tokenizer: Tokenizer,
    text_col: str = "text",
    ids_col: str = "token_ids",
    bytes_col: str = "decoded",
) -> DataFrame:
    """Combine :func:`encode` and :func:`decode` in one UDF. Chaining them keeps two Python workers alive per task."""

    def round_trip(texts: pa.Array) -> pa.Array:
        batch_size = len(texts) * _BYTES_PER_BATCH // max(texts.nbytes, 1) + 1
        encoded = (
            tokenizer.encode(texts[batch].to_pylist())
            for batch in iter_slices(max(len(texts), 1), batch_size)
        )
        chunks = [
            pa.StructArray.from_arrays([ids, tokenizer.decode(ids)], ["ids", "bytes"])
            for ids in encoded
        ]
        return pa.concat_arrays(chunks)

    round_trip_udf = make_arrow_udf(
        docs.sparkSession, round_trip, "struct<ids: array<int>, bytes: binary>"
    )
    [temp_col] = make_temp_column_names(docs, "coded", besides=[ids_col, bytes_col])
    output_cols = {ids_col: col(temp_col)["ids"], bytes_col: col(temp_col)["bytes"]}
    return (
        docs.withColumn(temp_col, round_trip_udf(coalesce(col(text_col), lit(""))))
        .withColumns(output_cols)
        .drop(temp_col)
    )
