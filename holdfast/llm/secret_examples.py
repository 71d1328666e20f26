"""Synthetic labelled findings for bootstrapping a secret classifier until reviewed findings are available.

Every value comes from a seeded random generator. None is a real credential.
"""

from __future__ import annotations

import base64
import string
import uuid
from collections.abc import Iterator
from random import Random

from pyspark.sql import DataFrame, SparkSession

from holdfast.llm.corpus import literal_table
from holdfast.llm.secret_features import (
    DICTIONARY,
    HARMLESS_WORDS,
    PROVIDER_PREFIXES,
    SECRET_WORDS,
)

_NUM_DRAWS = 160
_ASSIGNMENTS = ('{} = "{}"', "{}='{}'", "{}={}", "{}: {}", '"{}": "{}"', "{} = {}")
_PLACEHOLDERS = (
    "your_api_key_here",
    "changeme",
    "<insert-token>",
    "${SECRET_VALUE}",
    "example_password",
    "REPLACE_ME",
)
_PLAIN_PATHS = (
    None,
    "web",
    "forum/thread",
    "src/client.py",
    "config/production.yml",
    ".env",
    "docs/setup.md",
)
_SAMPLE_PATHS = ("tests/test_login.py", "docs/example.md", "fixtures/mock.json")
_GENERATED_PATHS = ("package-lock.json", "go.sum", "CHANGELOG")
# PEM block labels for private keys and for material that is safe to publish.
_PRIVATE_BLOCKS = (
    "PRIVATE KEY",
    "RSA PRIVATE KEY",
    "EC PRIVATE KEY",
    "OPENSSH PRIVATE KEY",
    "PGP PRIVATE KEY BLOCK",
)
_PUBLIC_BLOCKS = (
    "CERTIFICATE",
    "CERTIFICATE REQUEST",
    "PUBLIC KEY",
    "PGP PUBLIC KEY BLOCK",
    "PGP SIGNATURE",
)
_LOGIN_SCHEMES = ("amqp", "ftp", "https", "mysql", "postgres", "redis")


class _ExampleGenerator(Random):
    def letters(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(self.choices(alphabet, k=self.randint(min_length, max_length)))

    def prose(self) -> str:
        return " ".join(
            self.letters(string.ascii_lowercase, 2, 9)
            for _ in range(self.randint(0, 6))
        )

    def digest(self) -> str:
        size = self.choice((0, 32, 40, 40, 64))
        return (
            self.letters("0123456789abcdef", size, size)
            if size
            else str(uuid.UUID(int=self.getrandbits(128)))
        )

    def key(self) -> str:
        return self.letters(
            string.ascii_letters + string.digits + self.choice(("", "+/", "-_")), 20, 72
        )

    def provider_key(self) -> str:
        prefix = self.choice(PROVIDER_PREFIXES)
        return prefix + (
            self.letters(string.ascii_uppercase + "234567", 16, 16)
            if prefix.isupper()
            else self.key()
        )

    def password(self) -> str:
        return self.letters(string.ascii_letters + string.digits + "!#%*", 10, 18)

    def web_token(self) -> str:
        claims = (
            f'{{"{name}":"{self.password()}"}}'.encode() for name in ("alg", "sub")
        )
        return ".".join(
            base64.urlsafe_b64encode(part).decode().rstrip("=")
            for part in (*claims, self.randbytes(32))
        )

    def armoured(self, labels: tuple[str, ...], body: str | None = None) -> str:
        body = (
            body or base64.encodebytes(self.randbytes(self.randint(48, 900))).decode()
        )
        return "-----BEGIN {0}-----\n{1}-----END {0}-----".format(
            self.choice(labels), body
        )

    def login(self, password: str) -> str:
        user = self.letters(string.ascii_lowercase, 0, 9)
        host = self.letters(string.ascii_lowercase, 2, 12)
        return f"{self.choice(_LOGIN_SCHEMES)}://{user}:{password}@{host}.invalid"

    def identifier(self) -> str:
        words = self.choices(DICTIONARY, k=self.randint(2, 5))
        styles = (
            "".join(map(str.title, words)),
            "_".join(words).upper(),
            "/".join(words),
            ".".join(words),
        )
        return self.choice(styles) + self.letters(string.digits, 0, 3)

    def assigned(self, names: tuple[str, ...], value: str) -> str:
        name = self.choice(
            ("", f"{self.letters(string.ascii_lowercase, 2, 6)}_")
        ) + self.choice(names)
        return self.choice(_ASSIGNMENTS).format(
            self.choice((name, name.upper())), value
        )

    def findings(self) -> Iterator[tuple[tuple, str, str, bool]]:
        """Yield one finding of each kind as (possible paths, snippet containing the value, value, is_secret)."""
        yield from self.named_or_bare()
        yield from self.in_known_formats()

    def in_known_formats(self) -> Iterator[tuple[tuple, str, str, bool]]:
        placeholder_pem = self.armoured(
            _PRIVATE_BLOCKS, body=self.choice(("...", f" {self.prose()} "))
        )
        secrets = (self.armoured(_PRIVATE_BLOCKS), self.web_token())
        non_secrets = (self.armoured(_PUBLIC_BLOCKS), placeholder_pem)
        for value in (*secrets, *non_secrets):
            yield _PLAIN_PATHS, self.choice(
                (value, self.assigned(SECRET_WORDS, value))
            ), value, value in secrets
        yield _PLAIN_PATHS, self.login(
            value := self.choice((self.password, self.digest))()
        ), value, True
        yield _PLAIN_PATHS, self.login(
            value := self.choice(_PLACEHOLDERS)
        ), value, False

    def named_or_bare(self) -> Iterator[tuple[tuple, str, str, bool]]:
        for value in (self.digest(), self.key(), self.password(), self.provider_key()):
            yield _PLAIN_PATHS + _SAMPLE_PATHS, self.assigned(
                SECRET_WORDS, value
            ), value, True
        yield _PLAIN_PATHS, (value := self.provider_key()), value, True
        value = self.choice((self.key, self.digest))()
        yield _PLAIN_PATHS, f"{self.choice(SECRET_WORDS)} {self.choice(('', 'is '))}{value}", value, True

        value = self.choice((self.digest, self.key))()
        yield _PLAIN_PATHS + _GENERATED_PATHS, self.assigned(
            HARMLESS_WORDS, value
        ), value, False
        filler = self.choice("xX0*") * self.randint(8, 40)
        for value in (self.choice((*_PLACEHOLDERS, filler, filler)), self.identifier()):
            yield _PLAIN_PATHS + _SAMPLE_PATHS, self.assigned(
                SECRET_WORDS, value
            ), value, False
        yield _SAMPLE_PATHS, f"dummy {self.assigned(SECRET_WORDS, value := self.key())}", value, False
        value = self.choice(
            (self.identifier(), self.letters(string.ascii_lowercase, 8, 20))
        )
        yield _PLAIN_PATHS, self.assigned(
            ("name", "title", "note", "class"), value
        ), value, False
        numeric_value = self.letters(string.digits, 16, 24)
        uppercase_value = self.letters(string.ascii_uppercase, 16, 28)
        for value in (self.digest(), self.identifier(), numeric_value, uppercase_value):
            yield _PLAIN_PATHS + _GENERATED_PATHS, value, value, False


def generate_synthetic_findings(spark: SparkSession, seed: int = 0) -> DataFrame:
    """Generate synthetic keys, passwords and false positives as ``path``, ``text``, ``value`` and ``is_secret``."""
    generator = _ExampleGenerator(seed)
    rows = [
        (
            generator.choice(paths),
            f"{generator.prose()} {snippet} {generator.prose()}",
            value,
            is_secret,
        )
        for _ in range(_NUM_DRAWS)
        for paths, snippet, value, is_secret in generator.findings()
    ]
    return literal_table(
        spark, rows, "path string, text string, value string, is_secret boolean"
    )
