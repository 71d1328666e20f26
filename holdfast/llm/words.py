"""64-bit hashing of words and word n-grams. Words are delimited by ASCII whitespace (space and 0x09 to 0x0D)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import xxhash

from holdfast.runtime import register_module_by_value

register_module_by_value(__name__)

SUFFIX_BUCKETS = 256
# The multipliers of the SplitMix64 generator.
GOLDEN, _SPREAD_1, _SPREAD_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)

_CHUNK_BYTES = 1 << 18
_LONG_WORD = 32
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _SPREAD_1
    values = (values ^ (values >> 27)) * _SPREAD_2
    return values ^ (values >> 31)


def sliding_uint64_view(data: bytes | np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return a view of ``data`` whose element ``i`` is bytes ``i`` to ``i + 7`` read as a uint64."""
    return np.ndarray(len(data) - 7, f"{byte_order}u8", data, strides=(1,))


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start.nonzero()[0]


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    values = np.sort(values)
    return values[run_starts(values)]


def _hash_chunk(texts: list[bytes]) -> list[np.ndarray]:
    joined = b" ".join([b"", *texts, b" " * 8])
    data = np.frombuffer(joined, np.uint8)
    uint64_view = sliding_uint64_view(joined)
    is_whitespace = (data == 32) | (data - 9 < 5)
    boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
    starts, ends = boundaries[::2], boundaries[1::2]
    lengths = ends - starts

    hashes = mix64(
        lengths.view(np.uint64) * GOLDEN
        ^ (uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD, 8):
        remaining = lengths[pending] - offset
        hashes[pending] = mix64(
            hashes[pending]
            ^ (
                uint64_view[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
        )
        pending = pending[remaining > 8]
    for word_idx in pending.tolist():
        hashes[word_idx] = xxhash.xxh3_64_intdigest(
            joined[starts[word_idx] : ends[word_idx]]
        )

    suffix_bucket = data[ends - 1] + data[ends - 2] * (lengths > 1) * np.uint8(37)
    hashes = hashes << 8 | suffix_bucket
    return np.split(
        hashes,
        np.searchsorted(starts, np.cumsum([len(text) + 1 for text in texts[:-1]])),
    )


def hash_words(texts: Iterable[bytes]) -> Iterator[np.ndarray]:
    """Yield an array of word hashes for each text, in order.

    A hash modulo ``SUFFIX_BUCKETS`` depends only on the word's last two bytes, so it buckets words by suffix.
    """
    chunk, chunk_bytes = [], 0
    for text in texts:
        chunk.append(text)
        chunk_bytes += len(text) + 1
        if chunk_bytes >= _CHUNK_BYTES:
            yield from _hash_chunk(chunk)
            chunk, chunk_bytes = [], 0
    if chunk:
        yield from _hash_chunk(chunk)


def hash_windows(word_hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return a hash for each sliding window of ``window_size`` words, in order."""
    num_windows = max(len(word_hashes) - window_size + 1, 0)
    hashes = word_hashes[:num_windows] + np.uint64(window_size)
    for offset in range(1, window_size):
        hashes *= GOLDEN
        hashes += word_hashes[offset : offset + num_windows]
    return mix64(hashes)
