"""Training corpus pipeline: quality filtering, near and exact deduplication, secret redaction and packing.

Each stage takes the SparkSession, the previous stage's output and the input table directory.
All stages except the last preserve the input columns. Null ids and duplicate rows are allowed,
extra columns pass through, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from holdfast.llm.corpus import read_corpus_table, materialize_to_storage
from holdfast.llm.jobs import fit_reviewed_secret_forest
from holdfast.llm.minhash import SimilarityConfig, drop_near_duplicates
from holdfast.llm.packing import pack_documents
from holdfast.llm.quality import drop_low_quality, fit_quality_rules
from holdfast.llm.secret_scan import redact_secrets
from holdfast.llm.suffix_dedup import remove_repeats
from holdfast.llm.token_counts import count_tokens

# Fifty words almost always span at least this many bytes, so duplicate 50-word passages are removed.
REPEAT_BYTES = 200


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the static checks or the rules fitted on ``labels``, including null or empty text."""
    return drop_low_quality(
        docs, fit_quality_rules(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% similarity on five-word shingles), keeping the smallest id in each group."""
    return drop_near_duplicates(docs, SimilarityConfig(percent=80, shingle_words=5))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every occurrence of a duplicate passage and drop documents left empty."""
    return _refresh_char_count(remove_repeats(docs, REPEAT_BYTES))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact keys, tokens and passwords. No documents are dropped."""
    return _refresh_char_count(
        redact_secrets(docs, fit_reviewed_secret_forest(spark, sf_dir), path="source")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' BPE tokens into sequences of the allowed lengths, returning one row per chunk."""
    return pack_documents(count_tokens(docs))


STAGES = [
    ("quality_rules", filter_quality),
    ("minhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("secret_scan", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output to Parquet."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_to_storage(stage(spark, docs, sf_dir))
    return docs
