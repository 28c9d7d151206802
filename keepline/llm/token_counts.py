"""Incremental token counts that are updated after edits without re-encoding whole documents.

Each document has a segment tree. A leaf covers a short span of whole pre-tokens, and every node stores the
character and token counts of its subtree. An edit locates the affected leaves by character offset; only these
are re-split and re-encoded, and the updated sums are propagated to the root.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from keepline.llm.bpe import SPLIT_PATTERN, Tokenizer
from keepline.llm.tables import make_temp_column_names
from keepline.llm.workers import make_arrow_udf

LEAF_CHARS = 256
TREE_SCHEMA = "struct<chars: array<int>, tokens: array<int>>"
EDITS_SCHEMA = "array<struct<start: bigint, end: bigint, text: string>>"

_ARROW_TREE_TYPE = pa.struct(
    [("chars", pa.list_(pa.int32())), ("tokens", pa.list_(pa.int32()))]
)
_ARROW_EDIT_RESULT_TYPE = pa.struct(
    [("text", pa.string()), ("tree", _ARROW_TREE_TYPE), ("reencoded", pa.int64())]
)
# Pre-token boundaries that depend only on the character on either side, regardless of wider context.
_PRETOKEN_BOUNDARY = regex.compile(r"(?<=\S)(?=\s)|(?<=[\p{L}\p{N}])(?=\p{P})")

Edit = tuple[int, int, str]


@dataclass
class SegmentTree:
    """Subtree sums in heap order: node 1 is the root, node k has children 2k and 2k + 1, leaves fill the second half."""

    chars: list[int]
    tokens: list[int]

    @classmethod
    def over(cls, chars: Sequence[int], tokens: Sequence[int]) -> SegmentTree:
        """Build a tree from per-leaf counts, padded to a power of two with empty leaves."""
        num_leaves = 1 << max(len(chars) - 1, 0).bit_length()
        tree = cls([0] * (2 * num_leaves), [0] * (2 * num_leaves))
        tree._write(num_leaves, chars, tokens)
        return tree

    def locate(self, position: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf containing the character at ``position``."""
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node, start

    def replace(
        self, first: int, last: int, chars: list[int], tokens: list[int]
    ) -> None:
        """Replace leaves ``first`` through ``last`` inclusive, rebuilding the tree if the new leaves don't fit."""
        padding = last - first + 1 - len(chars)
        if padding >= 0:
            self._write(first, chars + [0] * padding, tokens + [0] * padding)
            return
        old_nodes = list(zip(self.chars, self.tokens))
        leaves = [
            *old_nodes[len(old_nodes) // 2 : first],
            *zip(chars, tokens),
            *old_nodes[last + 1 :],
        ]
        rebuilt = SegmentTree.over(*zip(*(leaf for leaf in leaves if leaf[0])))
        self.chars, self.tokens = rebuilt.chars, rebuilt.tokens

    def _write(self, first: int, chars: Sequence[int], tokens: Sequence[int]) -> None:
        last = first + len(chars) - 1
        self.chars[first : last + 1], self.tokens[first : last + 1] = chars, tokens
        while first > 1:
            first, last = first // 2, last // 2
            for node in range(first, last + 1):
                self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
                self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]


@dataclass
class _EditRegion:
    """A contiguous range of leaves, with its character span and the edits that affect it."""

    first: int
    last: int
    start: int
    end: int
    edits: list[Edit]


def _split_into_leaves(text: str, leaf_chars: int) -> list[str]:
    """Split text at pre-token boundaries. The last leaf may be twice as long, to accommodate small insertions."""
    leaves, start = [], 0
    while len(text) - start >= 2 * leaf_chars and (
        boundary := _PRETOKEN_BOUNDARY.search(text, start + leaf_chars)
    ):
        leaves.append(text[start : boundary.start()])
        start = boundary.start()
    return [*leaves, text[start:]]


def _measure_leaves(
    leaf_lists: list[list[str]], tokenizer: Tokenizer
) -> list[tuple[list[int], list[int]]]:
    """Return the character and token counts of every leaf, encoding all leaves in one batch."""
    token_counts = iter(
        tokenizer.count([leaf for leaves in leaf_lists for leaf in leaves]).tolist()
    )
    return [
        ([len(leaf) for leaf in leaves], [next(token_counts) for _ in leaves])
        for leaves in leaf_lists
    ]


def _build_trees(
    texts: list[str], tokenizer: Tokenizer, leaf_chars: int
) -> list[SegmentTree]:
    leaf_lists = [_split_into_leaves(text, leaf_chars) for text in texts]
    return [
        SegmentTree.over(*counts) for counts in _measure_leaves(leaf_lists, tokenizer)
    ]


def _normalise_edits(edits: Iterable[dict | None] | None, length: int) -> list[Edit]:
    """Drop invalid edits, sort the rest, clamp them to the text bounds and trim overlaps with earlier edits."""
    valid_edits = (edit for edit in edits or [] if edit and edit["start"] is not None)
    sorted_edits, prev_end = [], 0
    for start, end, text in sorted(
        (e["start"], max(e["end"] or 0, e["start"]), e["text"] or "")
        for e in valid_edits
    ):
        start = min(max(start, prev_end), length)
        prev_end = min(max(end, start), length)
        sorted_edits.append((start, prev_end, text))
    return sorted_edits


def _find_edit_regions(tree: SegmentTree, edits: list[Edit]) -> list[_EditRegion]:
    """Group edits by affected leaves. One character of context on each side keeps the region boundaries valid."""
    regions: list[_EditRegion] = []
    length = tree.chars[1]
    default_leaf = (len(tree.chars) // 2, 0)
    for edit in edits:
        first, start = tree.locate(max(edit[0] - 1, 0)) if length else default_leaf
        last, last_start = (
            tree.locate(min(edit[1], length - 1)) if length else default_leaf
        )
        if not regions or first > regions[-1].last:
            regions.append(_EditRegion(first, last, start, start, []))
        regions[-1].last, regions[-1].end = last, last_start + tree.chars[last]
        regions[-1].edits.append(edit)
    return regions


def _patch_text(text: str, start: int, end: int, edits: list[Edit]) -> str:
    parts = []
    for edit_start, edit_end, replacement in edits:
        parts += [text[start:edit_start], replacement]
        start = edit_end
    return "".join([*parts, text[start:end]])


def _apply_edits_to_batch(
    texts: list[str],
    stored_trees: list,
    edit_lists: list,
    tokenizer: Tokenizer,
    leaf_chars: int,
) -> list[dict]:
    results, pending_updates, new_leaves = [], [], []
    for text, raw_tree, raw_edits in zip(texts, stored_trees, edit_lists):
        is_reusable = bool(
            raw_tree and raw_tree["chars"] and raw_tree["tokens"]
        ) and raw_tree["chars"][1:2] == [len(text)]
        tree = (
            SegmentTree(**raw_tree)
            if is_reusable
            else _build_trees([text], tokenizer, leaf_chars)[0]
        )
        edits = _normalise_edits(raw_edits, len(text))
        reencoded = 0 if is_reusable else len(text)
        # Process right to left, so that growing the tree never shifts the leaves of a pending region.
        for region in reversed(_find_edit_regions(tree, edits)):
            patched = _patch_text(text, region.start, region.end, region.edits)
            pending_updates.append((tree, region))
            new_leaves.append(_split_into_leaves(patched, leaf_chars))
            reencoded += len(patched)
        results.append(
            {
                "text": _patch_text(text, 0, len(text), edits),
                "tree": vars(tree),
                "reencoded": reencoded,
            }
        )
    for (tree, region), (chars, tokens) in zip(
        pending_updates, _measure_leaves(new_leaves, tokenizer)
    ):
        bounds = (region.start, region.end - 1)
        first, last = (
            (tree.locate(position)[0] for position in bounds)
            if region.end
            else (region.first, region.last)
        )
        tree.replace(first, last, chars, tokens)
    return results


def _require_default_split_pattern(tokenizer: Tokenizer) -> None:
    if tokenizer.pattern != SPLIT_PATTERN:
        raise ValueError(
            "leaves are cut where the default split pattern ends a pre-token, so it must be used"
        )


def count_tokens(
    docs: DataFrame,
    tokenizer: Tokenizer,
    text_col: str = "text",
    leaf_chars: int = LEAF_CHARS,
) -> DataFrame:
    """Add or overwrite ``n_tokens`` and ``token_tree``, the segment tree to store alongside the text.

    Null and empty texts have zero tokens. All rows are preserved, including duplicates, and no shuffle is needed.
    """
    _require_default_split_pattern(tokenizer)

    def build_tree_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                vars(tree)
                for tree in _build_trees(texts.to_pylist(), tokenizer, leaf_chars)
            ],
            _ARROW_TREE_TYPE,
        )

    tree = make_arrow_udf(docs.sparkSession, build_tree_batch, TREE_SCHEMA)(
        coalesce(col(text_col), lit(""))
    )
    return docs.withColumn("token_tree", tree).withColumn(
        "n_tokens", col("token_tree.tokens")[1].cast("long")
    )


def apply_edits(
    docs: DataFrame,
    tokenizer: Tokenizer,
    edits_col: str = "edits",
    text_col: str = "text",
    leaf_chars: int = LEAF_CHARS,
) -> DataFrame:
    """Apply each row's edits to its text and update ``token_tree`` and ``n_tokens``; the result can be edited again.

    An edit ``(start, end, text)`` replaces the code points in ``[start, end)``, with offsets relative to the
    text before any of the row's edits. Out-of-range offsets are clamped to the text bounds. Edits are applied in
    (start, end, text) order, and an overlapping edit is trimmed to start where the previous one ends. A null end
    inserts and a null text deletes. Null lists, null edits and edits with a null start are ignored.

    A null document text is treated and returned as empty. A tree is rebuilt if it is null or doesn't match the
    text length. Adds or overwrites ``reencoded_chars``, the number of characters that were re-encoded.
    """
    _require_default_split_pattern(tokenizer)

    def edit_batch(texts: pa.Array, trees: pa.Array, edits: pa.Array) -> pa.Array:
        batch = _apply_edits_to_batch(
            texts.to_pylist(),
            trees.to_pylist(),
            edits.to_pylist(),
            tokenizer,
            leaf_chars,
        )
        return pa.array(batch, _ARROW_EDIT_RESULT_TYPE)

    edit_udf = make_arrow_udf(
        docs.sparkSession,
        edit_batch,
        f"struct<text: string, tree: {TREE_SCHEMA}, reencoded: long>",
    )
    result = edit_udf(
        coalesce(col(text_col), lit("")),
        col("token_tree"),
        col(edits_col).cast(EDITS_SCHEMA),
    )
    [result_col] = make_temp_column_names(docs, "edited")
    output_cols = {
        text_col: col(result_col)["text"],
        "token_tree": col(result_col)["tree"],
        "n_tokens": col(result_col)["tree"]["tokens"][1].cast("long"),
        "reencoded_chars": col(result_col)["reencoded"],
    }
    return docs.withColumn(result_col, result).withColumns(output_cols).drop(result_col)
