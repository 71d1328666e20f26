"""Task-side steps of suffix-array deduplication: building runs, partitioning them and sorting each bucket.

A *window* is a suffix truncated to the match length. Its *minimizer* (``lead`` in field and method names)
is its short, fixed-length substring with the lowest hash, so equal windows have the same minimizer at the
same offset. Consecutive windows that share a minimizer form a *run*, which is sorted as a single suffix
starting at the minimizer.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from holdfast.llm.words import GOLDEN, sliding_uint64_view, run_starts
from holdfast.runtime import register_module_by_value

register_module_by_value(__name__)

SAMPLES_PER_BUCKET = 16

_POSITION_BITS = 20
_WINDOWS_PER_BATCH = 1 << 15
_PAIRS_PER_BATCH = 1 << 12
_DIGIT_BYTES = 7
_HIGH_BYTE_MASKS = np.array(
    [(1 << 64) - (1 << 64 - 8 * count) for count in range(8)], np.uint64
)


class Span(NamedTuple):
    row: tuple[int, int]
    start: int
    end: int


class Run(NamedTuple):
    """Consecutive windows that share a minimizer. They cover ``text``, starting at ``offset`` in document ``row``."""

    row: tuple[int, int]
    offset: int
    text: bytes
    lead_start: int
    lead_end: int

    def lead(self) -> bytes:
        return self.text[self.lead_start : self.lead_end]


def minimizer_length(length: int) -> int:
    return 8 * min(4, max(1, length // 16))


def find_runs(text: bytes, length: int) -> Iterator[np.ndarray]:
    """Yield the runs of ``text`` in batches, as rows of (start, end, minimizer start, minimizer hash)."""
    minimizer_len = minimizer_length(length)
    for base in range(0, len(text) - length + 1, _WINDOWS_PER_BATCH):
        blocks = (
            sliding_uint64_view(text[base : base + _WINDOWS_PER_BATCH + length - 1])
            * GOLDEN
        )
        blocks ^= blocks >> 32
        count = len(blocks) - minimizer_len + 8
        hashes = blocks[:count] * GOLDEN
        for shift in range(8, minimizer_len, 8):
            hashes += blocks[shift : shift + count]
            hashes *= GOLDEN

        # Pack the position into the low bits so that ties resolve to the leftmost minimizer.
        minima = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
            count, dtype=np.uint64
        )
        covered = 1
        n_candidates = length - minimizer_len + 1
        while covered < n_candidates:
            step = min(covered, n_candidates - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step

        starts = run_starts(minima)
        minimizer_starts = (minima[starts] % (1 << _POSITION_BITS)).view(np.int64)
        ends = np.append(starts[1:], len(minima)) + length - 1
        yield np.array(
            [
                base + starts,
                base + ends,
                base + minimizer_starts,
                hashes[minimizer_starts].view(np.int64),
            ]
        ).T


class Splitters:
    """Sampled runs whose minimizers define the bucket boundaries for range partitioning.

    Runs that share a splitter's minimizer belong on both sides of its boundary. They are compared directly
    with the splitter, and mismatching parts are re-keyed by extending the minimizer to include the differing
    byte. This keeps equal windows in the same bucket while preventing skew from frequently repeated passages.
    """

    def __init__(self, sample: list[Run], length: int):
        self.length = length
        self.by_lead = {}
        self.leads = []
        while new_splitters := self._cut_full_buckets(sample):
            self.by_lead |= new_splitters
            self.leads = sorted(self.by_lead)
            parts = (part for run in sample for part in self.compare_at_boundaries(run))
            sample = [
                part
                for part in parts
                if isinstance(part, Run) and part.lead() not in self.by_lead
            ]

    def _cut_full_buckets(self, sample: list[Run]) -> dict[bytes, Run]:
        buckets = (
            list(runs) for _, runs in groupby(sorted(sample, key=Run.lead), self.bucket)
        )
        split_points = slice(
            SAMPLES_PER_BUCKET, -SAMPLES_PER_BUCKET // 2, SAMPLES_PER_BUCKET
        )
        return {run.lead(): run for runs in buckets for run in runs[split_points]}

    def bucket(self, run: Run) -> int:
        return bisect_right(self.leads, run.lead())

    def compare_at_boundaries(self, run: Run) -> Iterator[Run | Span]:
        """Yield the duplicate spans shared by ``run`` and a splitter, and the sub-runs that still need sorting."""
        pending = [run]
        while pending:
            run = pending.pop()
            splitter = self.by_lead.get(run.lead())
            if splitter is None or splitter == run:
                yield run
                continue
            row, offset, text, lead_start, lead_end = run
            left_len = _common_prefix_length(
                text[:lead_start][::-1], splitter.text[: splitter.lead_start][::-1]
            )
            right_len = _common_prefix_length(
                text[lead_start:], splitter.text[splitter.lead_start :]
            )
            start = lead_start - left_len
            end = lead_start + right_len
            if end - start >= self.length:
                splitter_pos = splitter.offset + splitter.lead_start
                yield Span(row, offset + start, offset + end)
                yield Span(
                    splitter.row, splitter_pos - left_len, splitter_pos + right_len
                )
            if end < len(text):
                shift = max(end + 1 - self.length, 0)
                pending.append(
                    Run(
                        row,
                        offset + shift,
                        text[shift:],
                        lead_start - shift,
                        end + 1 - shift,
                    )
                )
            if start > 0 and end >= self.length:
                pending.append(
                    Run(
                        row,
                        offset,
                        text[: min(start - 1 + self.length, end)],
                        start - 1,
                        lead_end,
                    )
                )


def _common_prefix_length(left: bytes, right: bytes) -> int:
    size = min(len(left), len(right))
    diff_bits = int.from_bytes(left[:size], "big") ^ int.from_bytes(right[:size], "big")
    return size - (diff_bits.bit_length() + 7) // 8


def multikey_quicksort(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the indices that sort the strings ``data[start:end]`` (Bentley and Sedgewick, 1997).

    Each pass applies a three-way partition to every unsorted range using a pivot's next digit, and only
    strings equal to the pivot advance to the following digit. A digit packs up to seven bytes and their
    count. ``data`` must have 8 bytes of padding.
    """
    blocks = sliding_uint64_view(data, ">")
    count = len(starts)
    ranks = np.zeros(count, np.int64)
    cursor = starts.copy()
    pivots = np.zeros(count, np.uint64)
    unsorted = np.random.default_rng(0).permutation(count)
    while len(unsorted):
        ranges, offsets = ranks[unsorted], cursor[unsorted]
        size = np.minimum(ends[unsorted] - offsets, _DIGIT_BYTES)
        digits = blocks[offsets] & _HIGH_BYTE_MASKS[size] | size.view(np.uint64)
        pivots[ranges] = digits
        less, equal = digits < pivots[ranges], digits == pivots[ranges]
        n_less, n_equal = (
            np.bincount(ranges[mask], minlength=count)[ranges] for mask in (less, equal)
        )
        ranges = ranges + n_less * ~less + n_equal * ~(less | equal)
        ranks[unsorted], cursor[unsorted] = ranges, offsets + size * equal
        unsorted = unsorted[(np.bincount(ranges)[ranges] > 1) & ~(equal & (size == 0))]
    return np.argsort(ranks, kind="stable")


def _pairwise_match_lengths(
    windows: np.ndarray, offsets: np.ndarray, limits: np.ndarray, pairs: np.ndarray
) -> np.ndarray:
    """Return the common prefix length of ``windows[offsets]`` for each pair of runs, capped at ``limits`` bytes."""
    match_lengths = limits[pairs].min(axis=0)
    for start in range(0, len(match_lengths), _PAIRS_PER_BATCH):
        batch = slice(start, start + _PAIRS_PER_BATCH)
        mismatches = (
            windows[offsets[pairs[0, batch]]] != windows[offsets[pairs[1, batch]]]
        )
        mismatches[:, -1] = True
        match_lengths[batch] = np.minimum(
            match_lengths[batch], mismatches.argmax(axis=1)
        )
    return match_lengths


class _Bucket:
    """The runs of one bucket, concatenated in ``data``.

    Attributes:
        before, after: bytes on each side of a run's minimizer start that match the next run in sort order.
        reach_before, reach_after: bytes on each side of a run's minimizer start that are known to be duplicated.
    """

    def __init__(self, texts: list[bytes], minimizer_starts: np.ndarray, length: int):
        padding = bytes(length + 1)
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        self.length = length
        self.lead_starts = minimizer_starts
        self.data = np.frombuffer(b"".join([padding, *texts, padding]), np.uint8)
        self.ends = len(padding) + np.cumsum(sizes)
        self.leads = self.ends - sizes + minimizer_starts
        self.before, self.after, self.reach_before, self.reach_after = np.zeros(
            (4, len(texts)), np.int64
        )

        self._compared_with = np.full(len(texts), -1)
        self._forwards = (
            sliding_window_view(self.data, length + 1),
            self.leads,
            self.ends - self.leads,
        )
        reversed_windows = sliding_window_view(self.data[::-1].copy(), length + 1)
        self._backwards = (
            reversed_windows,
            len(self.data) - self.leads,
            minimizer_starts,
        )

    def compare(self, pairs: np.ndarray) -> None:
        """Compare adjacent runs and record their duplicate ranges, skipping pairs that were already compared."""
        pairs = pairs[:, self._compared_with[pairs[0]] != pairs[1]]
        left_len = _pairwise_match_lengths(*self._backwards, pairs)
        right_len = _pairwise_match_lengths(*self._forwards, pairs)
        self._compared_with[pairs[0]], self.before[pairs[0]], self.after[pairs[0]] = (
            pairs[1],
            left_len,
            right_len,
        )
        is_duplicate = left_len + right_len >= self.length
        for runs in pairs[:, is_duplicate]:
            self.reach_before[runs] = np.maximum(
                self.reach_before[runs], left_len[is_duplicate]
            )
            self.reach_after[runs] = np.maximum(
                self.reach_after[runs], right_len[is_duplicate]
            )

    def step_left(
        self, order: np.ndarray, same_group: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split each group of adjacent runs on the nearest differing byte to the left of their minimizers.

        The sort is stable, so each new group is the suffix array of the suffixes that start at that byte.
        Runs that do not extend that far left are dropped.
        """
        same_group = same_group & (
            self.after[order[:-1]] >= minimizer_length(self.length)
        )
        group_ids = np.append(0, np.cumsum(~same_group))
        common_lengths = np.full(group_ids[-1] + 1, self.length)
        np.minimum.at(
            common_lengths,
            group_ids[:-1][same_group],
            self.before[order[:-1][same_group]],
        )

        can_extend = common_lengths[group_ids] < self.lead_starts[order]
        order = order[can_extend]
        group_ids = group_ids[can_extend]
        group_ids = (
            group_ids * 256
            + self.data[self.leads[order] - common_lengths[group_ids] - 1]
        )
        group_order = np.argsort(group_ids, kind="stable")
        return order[group_order], np.diff(group_ids[group_order]) == 0


def find_bucket_repeats(
    texts: list[bytes], minimizer_starts: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the windows that each run shares with another run.

    Start equals end if there are none. Among runs with the same match length before their minimizers,
    adjacent suffix array entries have the longest common prefix. Only adjacent runs are therefore
    compared, in progressively smaller groups.
    """
    bucket = _Bucket(texts, minimizer_starts, length)
    order = multikey_quicksort(bucket.data, bucket.leads, bucket.ends)
    same_group = np.ones_like(order[1:], bool)
    while same_group.any():
        bucket.compare(np.array([order[:-1][same_group], order[1:][same_group]]))
        order, same_group = bucket.step_left(order, same_group)
    return minimizer_starts - bucket.reach_before, minimizer_starts + bucket.reach_after
