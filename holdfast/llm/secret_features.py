"""Patterns for candidate secrets and the features a random forest uses to classify them, all as SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat_ws, lit, regexp_replace

CONTEXT_CHARS = 40

# Keywords that indicate a credential, a harmless random value and a placeholder, respectively.
SECRET_WORDS = (
    "auth",
    "bearer",
    "credential",
    "key",
    "passphrase",
    "passwd",
    "password",
    "pwd",
    "secret",
    "token",
)
HARMLESS_WORDS = (
    "checksum",
    "commit",
    "digest",
    "etag",
    "hash",
    "id",
    "integrity",
    "md5",
    "sha1",
    "sha256",
    "uuid",
)
PLACEHOLDER_WORDS = ("dummy", "example", "fake", "placeholder", "sample")
# Documented key prefixes of well-known services.
PROVIDER_PREFIXES = tuple(
    "AIza AKIA ASIA ghp_ ghs_ github_pat_ glpat- npm_ sk_live_ xoxb- xoxp-".split()
)
# Words common in English and in source code. Generated secrets contain few of them.
DICTIONARY = tuple(
    """abstract access account admin api application auth base buffer build cache change class client code config
    connection content context controller count create data default delete description document element environ
    error event example exception factory file format get group handler header here http index info input insert
    instance interface item key length list load local login manager message method model module name number object
    option output package page password path private process project provider public query read replace request
    resource response result secret server service session set source state status string system test text time
    token type update user value version view window write your""".split()
)

_PEM_BLOCK = r"-----BEGIN [A-Z ]++-----(?:[^-]++|-(?!----))*+-----END [A-Z ]++-----"
_QUOTED_VALUE = r"""(?<=[:=] ?["'])[^\s"']{8,}+(?=["'])"""
_ASSIGNED_VALUE = r"""(?<=[:=] ?)(?!/)[^\s"'@,;:=?&()]{8,}+={0,2}"""
_BARE_TOKEN = (
    r"(?=[\w+/-]{16})(?=.[a-z_+/-]*+[0-9A-Z])[\w+/-]++(?:\.[\w-]{16,}+){0,2}={0,2}"
)
# Matches a full PEM block, a value of at least 8 characters after ":" or "=", or a token of at least 16
# characters with a digit or uppercase letter after the first character.
CANDIDATE_PATTERN = (
    rf"(?<![\w+/-])(?:{_PEM_BLOCK}|{_QUOTED_VALUE}|{_ASSIGNED_VALUE}|{_BARE_TOKEN})"
)


def _regex_alternation(words: Iterable[str]) -> str:
    return f"(?:{'|'.join(sorted(words, key=len, reverse=True))})"


def features(
    value: Column, before: Column, after: Column, path: Column
) -> dict[str, Column]:
    """Build numeric features from a candidate's value, its surrounding text and its document path."""
    length = F.length(value)
    path = coalesce(path, lit(""))

    def match_ratio(pattern: str) -> Column:
        return 1 - F.length(regexp_replace(value, pattern, "")) / length

    def is_preceded_by(keywords: Iterable[str]) -> Column:
        return before.rlike(rf"(?i){_regex_alternation(keywords)}s?\W{{0,5}}(?:is )?\z")

    feature_columns = {
        "length": length,
        "digit_share": match_ratio("[0-9]"),
        "capital_share": match_ratio("[A-Z]"),
        "hex_share": match_ratio("[0-9a-fA-F]"),
        "sign_share": match_ratio("[^0-9A-Za-z]"),
        "digit_transitions": match_ratio("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        "case_transitions": match_ratio("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        "standstills": match_ratio(r"(.)(?=\1)"),
        "dictionary_coverage": match_ratio(f"(?i){_regex_alternation(DICTIONARY)}"),
        "provider_prefix": value.rlike(f"^{_regex_alternation(PROVIDER_PREFIXES)}"),
        "armoured": value.startswith("-----BEGIN "),
        "private_key": value.rlike("^-----BEGIN [A-Z ]*PRIVATE KEY"),
        "web_token": value.rlike(r"^eyJ[\w-]++\.eyJ"),
        "specimen_path": path.rlike("(?i)test|example|sample|fixture|mock"),
        "generated_path": path.rlike(r"(?i)lock|\.sum$|changelog"),
        "settings_path": path.rlike(r"(?i)config|settings|\.env|credential"),
        "assigned": before.rlike(r"""[:=] ?["']?\z"""),
        "in_login": before.rlike(r"://[^\s/:@]*:\z") & after.startswith("@"),
        "named_secret": is_preceded_by(SECRET_WORDS),
        "named_harmless": is_preceded_by(HARMLESS_WORDS),
        "specimen_nearby": concat_ws(" ", before, after).rlike(
            rf"(?i){_regex_alternation(PLACEHOLDER_WORDS)}(?!\.)"
        ),
    }
    return {name: feature.cast("double") for name, feature in feature_columns.items()}
