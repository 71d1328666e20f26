"""Byte-level BPE token counts, updated incrementally after edits without re-encoding entire documents.

:func:`index_tokens` builds a segment tree over each document's pre-tokens, as a column that can be
stored with the text. :func:`apply_edits` re-encodes only the leaves affected by edits and updates their
ancestors' sums. No operation in this module requires a shuffle.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, get, size, when

from holdfast.llm.corpus import (
    limit_arrow_batch_size,
    text_bytes,
    tokenizer_file,
    with_derived,
)
from holdfast.llm.pretokens import BoundedCache, as_strings, different, split_pretokens
from holdfast.llm.token_tree import Edit, TokenTree, build_leaves
from holdfast.runtime import register_module_by_value

register_module_by_value(__name__)

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern for the supported rank files, applied before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_TREE_SCHEMA = "struct<chars:array<int>,tokens:array<int>>"


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read merge ranks from a ``.tiktoken`` file. The file is only required on the machine that submits the job."""
    lines = Path(path or tokenizer_file(DEFAULT_RANKS)).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, filter(None, lines))
    }


class _TokenCounter:
    def __init__(self, ranks: dict[bytes, int]):
        # Pre-tokenize here because tiktoken's own splitter overflows its stack on very long runs of whitespace.
        encode = tiktoken.Encoding(
            "whole", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary
        split = regex.compile(SPLIT_PATTERN).findall
        self._tokens = BoundedCache(
            lambda pretoken: sum(map(len, map(encode, split(pretoken))))
        )

    def measure_all(self, texts: list[str]) -> list[np.ndarray]:
        """Return the character and token counts of every pre-token, as one array per text."""
        pretokens, offsets = split_pretokens(texts)
        token_counts = np.fromiter(
            map(self._tokens.__getitem__, different(pretokens)), np.int64
        )
        sizes = np.array(
            [pc.utf8_length(pretokens.dictionary).to_numpy(), token_counts]
        )
        return np.hsplit(sizes.take(pretokens.indices.to_numpy(), axis=1), offsets[1:])[
            :-1
        ]

    def measure(self, text: str) -> np.ndarray:
        return self.measure_all([text])[0]


def _tree_array(trees: list[TokenTree]) -> pa.Array:
    fields = [
        pa.array([tree.sums[row] for tree in trees], pa.list_(pa.int32()))
        for row in (0, 1)
    ]
    return pa.StructArray.from_arrays(fields, ["chars", "tokens"])


def _normalize_edits(edits: list[dict | None], length: int) -> Iterator[Edit]:
    cursor = 0
    for edit in sorted(
        (edit for edit in edits if edit and edit["start"] is not None),
        key=lambda edit: edit["start"],
    ):
        start = min(max(edit["start"], cursor), length)
        cursor = min(max(edit["end"] or 0, start), length)
        yield Edit(start, cursor, edit["replacement"] or "")


def count_tokens(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Add only ``n_tokens``, for texts that will not be edited. Edge cases are handled as in :func:`index_tokens`."""
    limit_arrow_batch_size(docs.sparkSession)
    ranks = read_ranks(ranks_path)

    @arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _TokenCounter(ranks)
        for texts in batches:
            yield pa.array(
                [sizes[1].sum() for sizes in counter.measure_all(as_strings(texts))],
                pa.int64(),
            )

    return with_derived(docs, count(text_bytes()), lambda total: {"n_tokens": total})


def _tree_columns(tree: Column) -> dict[str, Column]:
    return {"token_tree": tree, "n_tokens": get(tree["tokens"], 1).cast("long")}


def index_tokens(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Add ``token_tree``, the segment tree of ``text``, and ``n_tokens``, the total token count at its root.

    Each row is counted independently and without truncation, so null ids and duplicate rows are allowed.
    Null text is treated as empty and has 0 tokens, and special tokens are encoded as ordinary text. Existing
    columns with the output names are overwritten, and empty input returns an empty DataFrame.
    """
    limit_arrow_batch_size(docs.sparkSession)
    ranks = read_ranks(ranks_path)

    @arrow_udf(_TREE_SCHEMA)
    def build_trees(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _TokenCounter(ranks)
        for texts in batches:
            yield _tree_array(
                [
                    TokenTree.over(build_leaves(sizes))
                    for sizes in counter.measure_all(as_strings(texts))
                ]
            )

    return with_derived(docs, build_trees(text_bytes()), _tree_columns)


def _edit_batch(
    counter: _TokenCounter, texts: pa.Array, stored_trees: pa.Array, edits: pa.Array
) -> pa.Array:
    trees, new_texts, reencoded_counts = [], [], []
    for text, sums, row_edits in zip(
        as_strings(texts), stored_trees, edits.to_pylist()
    ):
        tree = (
            TokenTree(np.array([row.values.to_numpy() for row in sums.values()]))
            if sums.is_valid
            else None
        )
        if tree is None or tree.sums[0, 1] != len(text):
            tree = TokenTree.over(
                build_leaves(counter.measure(text)) if text else np.zeros((2, 1))
            )
        new_text, n_reencoded = tree.edit(
            text, _normalize_edits(row_edits or [], len(text)), counter.measure
        )
        trees.append(tree)
        new_texts.append(new_text)
        reencoded_counts.append(n_reencoded)
    columns = [
        pa.array(new_texts, pa.string()),
        _tree_array(trees),
        pa.array(reencoded_counts, pa.int64()),
    ]
    return pa.StructArray.from_arrays(columns, ["text", "tree", "encoded"])


def apply_edits(
    indexed_docs: DataFrame, edits_col: str = "edits", ranks_path: str | None = None
) -> DataFrame:
    """Apply edits to ``text``, update ``token_tree`` and ``n_tokens``, and add ``n_reencoded_chars``.

    ``edits_col`` names an array of (``start``, ``end``, ``replacement``) structs, with character offsets
    into the original text. Edits are applied in ``start`` order, with ties kept in array order. Offsets
    are clamped to the text bounds and to the end of the previous edit. A null ``end`` is an insertion,
    a null ``replacement`` is a deletion, and an edit with a null ``start`` is ignored.

    Rows without edits are unchanged and their texts never leave the JVM. In edited rows, null text is
    treated as empty, and the tree is rebuilt first if it is null or does not match the text length.
    """
    limit_arrow_batch_size(indexed_docs.sparkSession)
    ranks = read_ranks(ranks_path)
    has_edits = size(edits_col) > 0

    @arrow_udf(f"text string, tree {_TREE_SCHEMA}, encoded long")
    def edit_texts(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        counter = _TokenCounter(ranks)
        for batch in batches:
            yield _edit_batch(counter, *batch)

    def build_columns(edited: Column) -> dict[str, Column]:
        text = when(has_edits, edited["text"]).otherwise(col("text"))
        tree = when(has_edits, edited["tree"]).otherwise(col("token_tree"))
        return {
            "text": text,
            **_tree_columns(tree),
            "n_reencoded_chars": edited["encoded"],
        }

    inputs = (text_bytes(), col("token_tree"), col(edits_col))
    return with_derived(
        indexed_docs,
        edit_texts(*[when(has_edits, column) for column in inputs]),
        build_columns,
    )
