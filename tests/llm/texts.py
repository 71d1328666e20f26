"""Synthetic documents for the corpus tests."""

from __future__ import annotations

import re
from random import Random

DOCS_SCHEMA = "doc_id long, text string"
# Column names the operators use internally. Operators must still work when the input has columns with these names.
COLLIDING_COLUMN_NAMES = tuple(
    "_id _hash _value _key__id _repeats _kept node own hash_1 words start found".split()
)

_SYLLABLES = (
    "an",
    "ber",
    "ça",
    "do",
    "el",
    "fü",
    "gri",
    "ho",
    "ix",
    "ju",
    "ko",
    "lé",
    "mu",
    "nor",
    "pa",
    "qui",
    "ry",
)


def prose(seed: object, num_words: int) -> str:
    """Generate seeded random text in which word bigrams rarely repeat."""
    rng = Random(str(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_words(text: str, *positions: int, word: str = "other") -> str:
    """Return ``text`` with the words at ``positions`` replaced."""
    return " ".join(
        f"{word}{pos}" if pos in positions else original
        for pos, original in enumerate(text.split(" "))
    )


def split_words(text: str | None, lower: bool = False) -> list[str]:
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0D]+", text.encode().lower().decode() if lower else text
    )


def find_connected_components(
    num_nodes: int, edges: list[tuple[int, int]]
) -> list[set[int]]:
    """Return the connected component of each node in an undirected graph."""
    components = [{node} for node in range(num_nodes)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return components


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "One"),
    (5, " É  x\x00y\x1f 漢字 🙂\u0085  ▁ it's\n\n <|endoftext|>"),
    (None, prose("unnamed", 120)),
    (None, prose("also unnamed", 90)),
    (None, None),
    (6, prose("repeated row", 150)),
    (6, prose("repeated row", 150)),
    (7, prose("shared id", 110)),
    (7, prose("shared id too", 110)),
    (-(2**63), prose("lowest id", 80)),
    (2**63 - 1, prose("very long", 30_000)),
    (8, "x" * 70_000),
]
