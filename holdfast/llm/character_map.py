"""Character mapping, the first stage of a SentencePiece normaliser (e.g. NFKC or case folding)."""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping

from holdfast.llm.pretokens import BoundedCache
from holdfast.runtime import register_module_by_value

register_module_by_value(__name__)

_NEVER_MATCH = "(?!)"


def longest_match_pattern(strings: Collection[str]) -> re.Pattern:
    """Compile a regex that captures the longest match among ``strings`` at a given position."""
    return re.compile(
        f"({'|'.join(map(re.escape, sorted(strings, key=len, reverse=True))) or _NEVER_MATCH})"
    )


class CharacterMap:
    """A deterministic transducer that applies ``rules`` from left to right, longest match first.

    Unmatched text and ``protected`` strings pass through unchanged. Protected strings take precedence over all rules.
    """

    def __init__(self, rules: Mapping[str, str], protected: Collection[str] = ()):
        self._rules = rules
        self._protected = longest_match_pattern(protected)
        self._longest = max(map(len, rules))
        # Rules match only these characters, optionally preceded by one other. Text outside such spans is unchanged.
        rule_chars = re.escape(
            "".join(
                sorted(
                    {c for source in (*rules, *protected) for c in source[1:] or source}
                )
            )
        )
        self._stretch = re.compile(f"[^{rule_chars}]?[{rule_chars}]+")
        self._outputs = BoundedCache(self._rewrite_stretch)

    def _arc(self, text: str, start: int) -> tuple[int, str]:
        """Return the end offset and output string of the transition at ``start``."""
        if protected_match := self._protected.match(text, start):
            return protected_match.end(), protected_match[0]
        for end in range(min(start + self._longest, len(text)), start, -1):
            if text[start:end] in self._rules:
                return end, self._rules[text[start:end]]
        return start + 1, text[start]

    def _rewrite_stretch(self, span: str) -> str:
        parts, offset = [], 0
        while offset < len(span):
            offset, output = self._arc(span, offset)
            parts.append(output)
        return "".join(parts)

    def rewrite(self, text: str) -> str:
        return self._stretch.sub(lambda match: self._outputs[match[0]], text)
