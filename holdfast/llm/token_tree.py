"""A segment tree over a document's pre-tokens, used to update its token count incrementally after edits."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from holdfast.runtime import register_module_by_value

register_module_by_value(__name__)

# Returns the character count (first row) and token count (second row) of each pre-token in a text.
Measure = Callable[[str], np.ndarray]

PRETOKENS_PER_LEAF = 8
_MAX_PRETOKENS_PER_LEAF = 4 * PRETOKENS_PER_LEAF


class Edit(NamedTuple):
    start: int
    end: int
    replacement: str


@dataclass
class _Region:
    """A contiguous range of leaves, with its character offsets and the edits that affect it."""

    leaves: range
    start: int
    end: int
    edits: list[Edit]

    def edited(self, text: str) -> str:
        parts, cursor = [], self.start
        for edit in self.edits:
            parts += [text[cursor : edit.start], edit.replacement]
            cursor = edit.end
        return "".join(parts) + text[cursor : self.end]


def build_leaves(pretoken_sizes: np.ndarray, n_leaves: int | None = None) -> np.ndarray:
    """Distribute pre-tokens evenly across ``n_leaves`` leaves (by default, as many as needed) and sum their sizes."""
    n_pretokens = pretoken_sizes.shape[1]
    n_leaves = n_leaves or max(1, -(-n_pretokens // PRETOKENS_PER_LEAF))
    prefix_sums = np.zeros((2, n_pretokens + 1), np.int64)
    np.cumsum(pretoken_sizes, axis=1, out=prefix_sums[:, 1:])
    bounds = prefix_sums[:, np.arange(n_leaves + 1) * n_pretokens // n_leaves]
    return bounds[:, 1:] - bounds[:, :-1]


class TokenTree:
    """Segment tree of character and token counts. Node 1 is the root; node ``i`` has children ``2i`` and ``2i + 1``."""

    def __init__(self, sums: np.ndarray):
        self.sums = sums

    @classmethod
    def over(cls, leaves: np.ndarray) -> TokenTree:
        width = 1 << (leaves.shape[1] - 1).bit_length()
        sums = np.zeros((2, 2 * width), np.int32)
        sums[:, width : width + leaves.shape[1]] = leaves
        while width > 1:
            np.add(
                sums[:, width : 2 * width : 2],
                sums[:, width + 1 : 2 * width : 2],
                out=sums[:, width // 2 : width],
            )
            width //= 2
        return cls(sums)

    @property
    def _width(self) -> int:
        return self.sums.shape[1] // 2

    def _leaf_at(self, position: int) -> tuple[int, int, int]:
        """Return the index, start offset and end offset of the leaf containing ``position``, clamped to the text."""
        char_counts, node, start = self.sums[0], 1, 0
        position = max(min(position, char_counts.item(1) - 1), 0)
        for _ in range(self._width.bit_length() - 1):
            node *= 2
            if position >= start + char_counts.item(node):
                start = start + char_counts.item(node)
                node = node + 1
        return node - self._width, start, start + char_counts.item(node)

    def _set_leaves(self, first_leaf: int, leaves: np.ndarray) -> None:
        low = self._width + first_leaf
        high = low + leaves.shape[1]
        self.sums[:, low:high] = leaves
        while low > 1:
            low, high = low // 2, (high + 1) // 2
            self.sums[:, low:high] = (
                self.sums[:, 2 * low : 2 * high : 2]
                + self.sums[:, 2 * low + 1 : 2 * high : 2]
            )

    def _regions(self, edits: Iterable[Edit]) -> list[_Region]:
        """Group edits by affected leaves. One character of context on each side keeps region boundaries valid."""
        regions: list[_Region] = []
        for edit in edits:
            (first_leaf, start, _), (last_leaf, _, end) = self._leaf_at(
                edit.start - 1
            ), self._leaf_at(edit.end)
            if not regions or first_leaf >= regions[-1].leaves.stop:
                regions.append(_Region(range(first_leaf, first_leaf), start, start, []))
            region = regions[-1]
            region.leaves, region.end = range(region.leaves.start, last_leaf + 1), end
            region.edits.append(edit)
        return regions

    def edit(
        self, text: str, edits: Iterable[Edit], measure: Measure
    ) -> tuple[str, int]:
        """Apply sorted, non-overlapping edits and return the new text and the number of re-encoded characters."""
        parts = []
        cursor = 0
        n_reencoded = 0
        overflows = []
        for region in self._regions(edits):
            new_text = region.edited(text)
            parts += [text[cursor : region.start], new_text]
            cursor = region.end
            n_reencoded = n_reencoded + len(new_text)
            pretoken_sizes = measure(new_text)
            if pretoken_sizes.shape[1] <= len(region.leaves) * _MAX_PRETOKENS_PER_LEAF:
                self._set_leaves(
                    region.leaves.start,
                    build_leaves(pretoken_sizes, len(region.leaves)),
                )
            else:
                overflows.append((region.leaves, build_leaves(pretoken_sizes)))
        if overflows:
            self._widen(overflows)
        return "".join(parts) + text[cursor:], n_reencoded

    def _widen(self, overflows: list[tuple[range, np.ndarray]]) -> None:
        """Rebuild the tree from its leaf counts to fit long insertions, without re-encoding any text."""
        old_leaves = self.sums[:, self._width :]
        parts = []
        cursor = 0
        for leaf_range, new_leaves in overflows:
            parts += [old_leaves[:, cursor : leaf_range.start], new_leaves]
            cursor = leaf_range.stop
        all_leaves = np.hstack([*parts, old_leaves[:, cursor:]])
        self.sums = self.over(all_leaves[:, all_leaves[0] > 0]).sums
