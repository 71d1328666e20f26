"""Tests for token counts before and after edits, compared with full-text tiktoken encoding."""

from __future__ import annotations

from random import Random

import pytest
import tiktoken
from pyspark.sql.functions import col, when

from holdfast.llm import jobs
from holdfast.llm.corpus import materialize_to_storage
from holdfast.llm.token_counts import (
    SPLIT_PATTERN,
    apply_edits,
    count_tokens,
    index_tokens,
    read_ranks,
)
from tests.comparison import assert_same_rows, rows
from tests.llm.texts import COLLIDING_COLUMN_NAMES, EDGE_CASE_ROWS, prose

EDITS_SCHEMA = (
    "doc_id long, edits array<struct<start:long,end:long,replacement:string>>"
)
# Fragments whose tokenization depends on the adjacent text.
EDGE_CASE_FRAGMENTS = (
    " ",
    " ",
    "  ",
    "\n",
    " ",
    " ",
    "　",
    "'",
    "s",
    "'ll",
    "the",
    "ing",
    "é",
    "12",
    ".",
    "漢",
    "🙂",
)


@pytest.fixture(scope="module")
def tokens():
    encoding = tiktoken.Encoding(
        "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(), special_tokens={}
    )
    return lambda text: len(encoding.encode_ordinary(text or ""))


def test_counts_stay_exact_across_successive_materialized_edits(
    documents, table, tokens
):
    rng = Random(2)

    def generate_text(num_fragments: int) -> str:
        return "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=num_fragments))

    texts = [generate_text(rng.choice([0, 1, 30, 900])) for _ in range(300)]
    indexed_df = index_tokens(documents(*enumerate(texts)))
    for _ in range(4):
        edits = []
        for doc_id, text in enumerate(texts):
            offsets = sorted(
                rng.randint(0, len(text)) for _ in range(2 * rng.randint(0, 4))
            )
            bounds = zip(offsets[::2], offsets[1::2])
            spans = [
                (start, rng.choice([start, min(start + 1, end), end]))
                for start, end in bounds
            ]
            edits.append(
                [
                    (*span, generate_text(rng.choice([0, 1, 1, 3, 700])))
                    for span in spans
                ]
            )
            for start, end, replacement in reversed(edits[-1]):
                texts[doc_id] = (
                    texts[doc_id][:start] + replacement + texts[doc_id][end:]
                )
        indexed_df = materialize_to_storage(
            apply_edits(
                indexed_df.join(table(EDITS_SCHEMA, *enumerate(edits)), "doc_id")
            ).drop("edits")
        )
        assert_same_rows(
            indexed_df.select("text", "n_tokens"),
            [(text, tokens(text)) for text in texts],
        )


def test_edit_in_long_text_reencodes_only_nearby_characters(documents, table, tokens):
    text = prose("long", 40_000)
    edits_df = table(EDITS_SCHEMA, (1, [(100_000, 100_003, "new words")]))
    (edited,) = apply_edits(
        index_tokens(documents((1, text))).join(edits_df, "doc_id")
    ).collect()
    assert (
        edited.n_tokens == tokens(f"{text[:100_000]}new words{text[100_003:]}")
        and edited.n_reencoded_chars < 200
    )


def test_apply_edits_handles_malformed_edits_and_stale_token_tree(
    documents, table, tokens
):
    cases = [
        (None, "one two"),
        ([], "one two"),
        ([None, (None, 2, "x")], "one two"),
        ([(-5, 1, "O"), (90, 99, "!")], "One two!"),
        ([(4, 7, None), (3, None, ","), (3, 1, ";")], "one,; "),
        ([(0, 5, "a"), (2, 6, "b")], "abo"),
    ]
    indexed_df = index_tokens(
        documents(*[(n, "one two") for n in range(len(cases) + 1)], (-1, None))
    )
    stale_df = indexed_df.withColumn(
        "text",
        when(col("doc_id") == len(cases), "changed since").otherwise(col("text")),
    )
    edits_df = table(
        EDITS_SCHEMA,
        *enumerate(case for case, _ in cases),
        (len(cases), [(0, 1, "C")]),
        (-1, [(0, 0, "new")]),
    )
    expected = [
        (text, tokens(text))
        for text in (*[text for _, text in cases], "Changed since", "new")
    ]
    assert_same_rows(
        apply_edits(stale_df.join(edits_df, "doc_id")).select("text", "n_tokens"),
        expected,
    )


@pytest.mark.parametrize("count", [index_tokens, count_tokens])
def test_handles_edge_case_rows_column_collisions_and_empty_input(
    odd_docs, documents, tokens, count
):
    result_df = count(odd_docs.withColumn("n_tokens", odd_docs.text)).drop("token_tree")
    assert_same_rows(
        result_df,
        [
            (*row, *["mine"] * len(COLLIDING_COLUMN_NAMES), tokens(row[1]))
            for row in EDGE_CASE_ROWS
        ],
    )
    assert rows(count(documents())) == []


def test_count_tokens_handles_very_long_whitespace_run(documents):
    assert (
        count_tokens(documents((1, " " * 1_200_000 + "x"))).first().n_tokens
        == 1_200_000
    )


def test_token_index_job_matches_tiktoken(spark, medium, tokens):
    assert all(
        row.n_tokens == tokens(row.text)
        for row in jobs.token_index(spark, medium).drop("token_tree").collect()
    )
