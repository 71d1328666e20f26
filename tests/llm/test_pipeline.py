"""End-to-end pipeline tests on a corpus with injected defects. The secret token is fake."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql.functions import col, length, lit

import corpus_pipeline
from holdfast.llm.corpus import read_corpus_table, materialize_to_storage
from holdfast.llm.secret_scan import MASK
from tests.comparison import assert_same_rows, rows, values
from tests.llm.texts import COLLIDING_COLUMN_NAMES, EDGE_CASE_ROWS, prose, replace_words

TOKEN = hashlib.sha1(b"made up").hexdigest()
PASSAGE = prose("passage", 51)
CLEAN_DOCS = {n: prose(n, 120) for n in range(100, 130)}
LOW_QUALITY_DOCS = {n: prose(n, 120).replace(" ", "### ") for n in range(200, 215)}
DUPLICATE_DOCS = {300: CLEAN_DOCS[100], 301: replace_words(CLEAN_DOCS[101], 60)}
SHARED_PASSAGE_DOCS = {
    n: f"{prose(n, 70)}{n % 10} {PASSAGE} {n % 10}{prose(-n, 70)}" for n in (400, 401)
}
DOCS_WITH_SECRETS = {500: f'{prose(500, 70)} token = "{TOKEN}" {prose(501, 70)}'}


@pytest.fixture
def write_corpus(documents, table, tmp_path):
    def write(docs: list[tuple], labels: list[tuple]) -> str:
        extra_columns = {
            "lang": lit(None).cast("string"),
            "source": lit(None).cast("string"),
        }
        extra_columns["n_chars"] = length("text").cast("long")
        extra_columns |= dict.fromkeys(
            (*COLLIDING_COLUMN_NAMES, "kept", "n_tokens"), lit("mine")
        )
        documents(*docs).withColumns(extra_columns).write.parquet(
            f"{tmp_path}/documents.parquet"
        )
        table("doc_id long, quality int", *labels).write.parquet(
            f"{tmp_path}/labels.parquet"
        )
        return str(tmp_path)

    return write


def test_each_stage_removes_only_its_target_defect(spark, write_corpus):
    input_docs = (
        CLEAN_DOCS
        | LOW_QUALITY_DOCS
        | DUPLICATE_DOCS
        | SHARED_PASSAGE_DOCS
        | DOCS_WITH_SECRETS
    )
    data_dir = write_corpus(
        [*input_docs.items(), *EDGE_CASE_ROWS],
        [
            (n, int(n in CLEAN_DOCS))
            for n in (*CLEAN_DOCS, *list(LOW_QUALITY_DOCS)[:10])
        ],
    )
    stage_dfs = [read_corpus_table(spark, data_dir)]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize_to_storage(stage(spark, stage_dfs[-1], data_dir)))

    deduplicated_docs = {
        n: text.replace(f" {PASSAGE} ", "") for n, text in SHARED_PASSAGE_DOCS.items()
    }
    redacted_docs = {500: DOCS_WITH_SECRETS[500].replace(TOKEN, MASK)}
    expected = [
        DUPLICATE_DOCS | SHARED_PASSAGE_DOCS | DOCS_WITH_SECRETS,
        SHARED_PASSAGE_DOCS | DOCS_WITH_SECRETS,
        deduplicated_docs | DOCS_WITH_SECRETS,
        deduplicated_docs | redacted_docs,
    ]
    for stage_df, remaining_docs in zip(stage_dfs[1:], expected):
        assert stage_df.dtypes == stage_dfs[0].dtypes
        result_df = stage_df.filter(col("doc_id").between(100, 999)).select(
            "doc_id", "text", "n_chars", "kept"
        )
        assert_same_rows(
            result_df,
            [
                (n, text, len(text), "mine")
                for n, text in (CLEAN_DOCS | remaining_docs).items()
            ],
        )
    edge_case_ids = [None, None, 6, 7, 7, -(2**63), 2**63 - 1]
    assert_same_rows(
        stage_dfs[4].select("doc_id"),
        zip([*CLEAN_DOCS, *deduplicated_docs, *redacted_docs, *edge_case_ids]),
    )
    assert_same_rows(
        stage_dfs[5].filter("doc_offset = 0").select("doc_id"),
        stage_dfs[4].select("doc_id"),
    )


def test_handles_empty_input(spark, write_corpus):
    assert rows(corpus_pipeline.run(spark, write_corpus([], []))) == []


def test_packs_most_high_quality_and_few_low_quality_documents(spark, medium, sql_rows):
    packed_ids = set(values(corpus_pipeline.run(spark, medium), "doc_id"))
    high_quality_ids, low_quality_ids = (
        {
            n
            for (n,) in sql_rows(
                medium, f"SELECT doc_id FROM labels WHERE quality = {q}"
            )
        }
        for q in (1, 0)
    )
    assert len(packed_ids & high_quality_ids) > 0.8 * len(high_quality_ids) and len(
        packed_ids & low_quality_ids
    ) <= 0.05 * len(low_quality_ids)
