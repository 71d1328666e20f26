"""Tests for secret scanning and redaction. All keys, tokens and passwords here are fake."""

from __future__ import annotations

import base64
import hashlib
import re

import pytest
from pyspark.sql.functions import count, lit, xxhash64

from holdfast.llm import jobs
from holdfast.llm.secret_examples import generate_synthetic_findings
from holdfast.llm.secret_scan import (
    MASK,
    fit_secret_forest,
    redact_secrets,
    scan_secrets,
)
from tests.comparison import assert_same_rows, rows, values
from tests.llm.texts import prose
from tests.test_plan_shapes import get_query_plan

DIGEST = hashlib.sha1(b"made up").hexdigest()
SECRETS = {
    'token = "{}"': DIGEST,
    "DB_PASSWORD={}": "tr0Ub4dor#3x",
    "Authorization: Bearer {}": "q8Zk2LmP0vXr7TnB4yHs9WcD1fJg",
    "{}": "ghp_" + "a1B2c3D4e5F6" * 3,
}
NON_SECRETS = (
    f"commit {DIGEST}",
    f'sha256: "{DIGEST}"',
    'api_key = "your_api_key_here"',
    "token: xxxxxxxxxxxxxxxxxxxx",
    "order 4068516892505468",
    "class AbstractRequestHandlerFactory2",
    "DONAUDAMPFSCHIFFFAHRT!!",
    "Note: everything is fine",
)
FINDINGS_SCHEMA = "path string, text string, value string, is_secret boolean"


@pytest.fixture(scope="module")
def forest(spark):
    return fit_secret_forest(generate_synthetic_findings(spark))


def test_detects_and_redacts_secrets_without_false_positives(documents, forest):
    def build_text(values_by_template: dict[str, str]) -> str:
        lines = [
            template.format(value) for template, value in values_by_template.items()
        ]
        return f" 🙂 {prose(1, 12)}\n".join([*lines[:2], *NON_SECRETS, *lines[2:]])

    original_text = build_text(SECRETS)
    docs_df = documents(
        (1, original_text),
        (1, original_text),
        (None, original_text),
        (2, " ".join(NON_SECRETS[:2])),
    )
    findings = [
        (row.doc_id, original_text[row.start : row.end], row.sha256)
        for row in scan_secrets(docs_df, forest).collect()
    ]
    digests = [
        (value, hashlib.sha256(value.encode()).hexdigest())
        for value in SECRETS.values()
    ]
    assert_same_rows(
        findings, [(doc_id, *secret) for doc_id in (1, None) for secret in digests]
    )
    redacted_text = build_text(dict.fromkeys(SECRETS, MASK))
    expected = [
        (1, redacted_text),
        (1, redacted_text),
        (None, redacted_text),
        (2, " ".join(NON_SECRETS[:2])),
    ]
    assert_same_rows(redact_secrets(docs_df, forest), expected)


def armoured(pem_label: str, line_break: str = "\n") -> str:
    body = base64.encodebytes(hashlib.shake_128(b"made up").digest(600)).decode()
    return f"-----BEGIN {pem_label}-----\n{body}-----END {pem_label}-----".replace(
        "\n", line_break
    )


def test_fully_redacts_private_keys_jwts_and_url_passwords(documents, forest):
    jwt_parts = (
        b'{"alg":"HS256"}',
        b'{"sub":"nobody","exp":1}',
        hashlib.sha256(b"made up").digest(),
    )
    jwt = ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in jwt_parts
    )
    leaks = [
        ("copy this:\n{}\nand log in", armoured("RSA PRIVATE KEY")),
        ('"private_key": "{}\\n",', armoured("PRIVATE KEY", line_break="\\n")),
        ("postgres://reports:{}@db.invalid:5432/sales", "k7Rw2pXq9Lm4"),
        ("redis://:{}@cache.invalid", DIGEST),
        ("the reply was {} and no more", jwt),
    ]
    benign_texts = [
        armoured("CERTIFICATE"),
        armoured("PUBLIC KEY"),
        "it runs from -----BEGIN PRIVATE KEY----- down to -----END PRIVATE KEY-----",
        "postgres://reports:${DB_PASSWORD}@db.invalid/sales",
        "write to mailto:anna.lindqvist84@mail.invalid",
    ]
    docs_df = documents(
        *enumerate([template.format(value) for template, value in leaks] + benign_texts)
    )
    redacted_texts = [template.format(MASK) for template, _ in leaks]
    assert (
        values(redact_secrets(docs_df, forest).orderBy("doc_id"), "text")
        == redacted_texts + benign_texts
    )


def test_ignores_unterminated_pem_blocks(documents, forest):
    pem_header = "-----BEGIN PRIVATE KEY-----\n"
    assert (
        rows(
            scan_secrets(
                documents((1, pem_header * 20_000), (2, pem_header + "a-b " * 200_000)),
                forest,
            )
        )
        == []
    )


def test_redacts_document_containing_only_secrets(documents, forest):
    (redacted_row,) = redact_secrets(
        documents((1, f"token={DIGEST}\n" * 20_000)), forest
    ).collect()
    assert redacted_row.text == f"token={MASK}\n" * 20_000


def test_classifies_held_out_findings_accurately(spark, forest):
    held_out_df = generate_synthetic_findings(spark, seed=1).withColumn(
        "doc_id", xxhash64("text")
    )
    scanned_df = held_out_df.join(
        scan_secrets(held_out_df, forest, "path"), "doc_id", "left"
    )
    detection_rates = dict(
        rows(scanned_df.groupBy("is_secret").agg(count("start") / count("*")))
    )
    assert detection_rates[True] > 0.97 and detection_rates[False] < 0.02


def test_learns_path_features_from_reviewed_findings(table):
    candidate_values = [hashlib.sha1(bytes([n])).hexdigest() for n in range(80)]
    paths = ("tests/login.py", "src/login.py")
    findings = [
        (paths[n % 2], f"key={value}", value, n % 2 == 1)
        for n, value in enumerate(candidate_values)
    ]
    reviewed_df = table(FINDINGS_SCHEMA, *findings, (None,) * 4)
    docs_df = table(
        "doc_id long, text string, file string",
        *[(n, f"key={DIGEST}", path) for n, path in enumerate(paths)],
    )
    assert values(
        scan_secrets(docs_df, fit_secret_forest(reviewed_df), "file"), "doc_id"
    ) == [1]
    with pytest.raises(ValueError, match="both"):
        fit_secret_forest(reviewed_df.where("is_secret"))


def test_handles_edge_case_rows_column_name_collisions_and_empty_input(
    odd_docs, documents, forest
):
    input_df = odd_docs.withColumns(
        {name: lit(None).cast("string") for name in ("path", "features", "probability")}
    )
    assert_same_rows(redact_secrets(input_df, forest, "path"), input_df)
    assert (
        rows(scan_secrets(documents(), forest))
        == rows(redact_secrets(documents(), forest))
        == []
    )


def test_job_finds_injected_tokens_without_python_udfs(spark, large, sql_rows):
    docs = sql_rows(large, "SELECT doc_id, text FROM documents")
    expected_spans = [
        (doc_id, *match.span(1))
        for doc_id, text in docs
        for match in re.finditer(r'(?i)token = "(\w+)"', text)
    ]
    result_df = jobs.secret_findings(spark, large)
    assert expected_spans and not re.search(
        "Python|Arrow|Pandas", get_query_plan(result_df)
    )
    assert_same_rows(result_df.select("doc_id", "start", "end"), expected_spans)
