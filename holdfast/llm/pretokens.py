"""Pre-tokenization: split texts at boundaries no token can cross, so each distinct pre-token is encoded only once."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import Any

import numpy as np
import pyarrow as pa

from holdfast.runtime import register_module_by_value

register_module_by_value(__name__)

_CACHE_MAX_ENTRIES = 1 << 19
_CACHE_MAX_KEY_LENGTH = 64
# The second-to-last UTF-8 bytes of non-ASCII whitespace characters and of the SentencePiece marker U+2581.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x96, 0x9A, 0xC2)


class BoundedCache(dict):
    """Memoization cache for ``compute``. Long keys are not stored, and the cache is cleared when full."""

    def __init__(self, compute: Callable[[Any], Any]):
        super().__init__()
        self._compute = compute

    def __missing__(self, key: Hashable) -> Any:
        if len(self) >= _CACHE_MAX_ENTRIES:
            self.clear()
        result = self._compute(key)
        if len(key) <= _CACHE_MAX_KEY_LENGTH:
            self[key] = result
        return result


def split_pretokens(
    texts: list[str], split_table: np.ndarray | None = None
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts before each space that follows a non-whitespace character.

    Texts are also split between adjacent bytes ``a`` and ``b`` wherever ``split_table[a, b]`` is true.
    Returns a dictionary-encoded array of all pre-tokens, and each text's offsets into that array.
    """
    encoded = [text.encode() for text in texts]
    joined = b"".join(encoded)
    data = np.frombuffer(joined, np.uint8)
    text_offsets = np.cumsum([0, *map(len, encoded)])
    space_offsets = np.flatnonzero(data[2:] == 32) + 2
    prev_bytes = data[space_offsets - 1]
    follows_whitespace = (
        (prev_bytes == 32)
        | (prev_bytes - 9 < 5)
        | ((prev_bytes >= 0x80) & np.isin(data[space_offsets - 2], _WIDE_SPACE_BYTES))
    )

    is_boundary = np.zeros(len(data) + 1, bool)
    if split_table is not None:
        is_boundary[1:-1] = split_table.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
    is_boundary[space_offsets[~follows_whitespace]] = is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    pretokens = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(joined)
    )
    return pretokens.dictionary_encode(), np.searchsorted(boundaries, text_offsets)


def different(pretokens: pa.DictionaryArray) -> np.ndarray:
    """Return the distinct pre-token strings that ``pretokens.indices`` refers to."""
    return pretokens.dictionary.to_numpy(zero_copy_only=False)


def as_strings(texts: pa.Array) -> list[str]:
    """Decode UTF-8 bytes, mapping nulls to empty strings and invalid bytes to U+FFFD."""
    return [(text or b"").decode(errors="replace") for text in texts.to_pylist()]
