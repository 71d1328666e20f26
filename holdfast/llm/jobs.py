"""Corpus processing jobs that read the ``documents``, ``labels`` and ``embeddings`` tables from a source directory."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, crc32, length, lit, sha2, size

from holdfast.functions.aggregates import alias_columns
from holdfast.llm.corpus import (
    join_derived_columns,
    read_corpus_table,
    releasing_shuffles,
    row_key,
    materialize_to_storage,
    text_bytes,
)
from holdfast.llm.embedding_dedup import near_duplicate_vectors
from holdfast.llm.language_model import fit_language_model, score_documents
from holdfast.llm.licenses import scan_licenses
from holdfast.llm.minhash import SimilarityConfig, near_duplicates
from holdfast.llm.packing import pack_documents
from holdfast.llm.quality import fit_quality_rules, evaluate_quality
from holdfast.llm.secret_examples import generate_synthetic_findings
from holdfast.llm.secret_scan import fit_secret_forest, scan_secrets
from holdfast.llm.sentence_pieces import encode_pieces, load_transducer
from holdfast.llm.suffix_dedup import find_repeated_words, find_repeats, without_spans
from holdfast.llm.token_counts import count_tokens, index_tokens


def _texts(spark: SparkSession, source: str) -> DataFrame:
    return read_corpus_table(spark, source).select("doc_id", "text")


def _total_span_length(spans: Column) -> Column:
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span["end"] - span["start"]
    )


def fit_reviewed_secret_forest(
    spark: SparkSession, source: str
) -> RandomForestClassificationModel:
    """Train a random forest on ``reviewed_secrets``, falling back to synthetic findings if the table is missing."""
    try:
        findings = read_corpus_table(spark, source, "reviewed_secrets")
    except FileNotFoundError:
        findings = generate_synthetic_findings(spark)
    return fit_secret_forest(findings)


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Count each document's bytes covered by duplicate 400-byte substrings, and hash the remaining text.

    A duplicate passage of over 50 words can still be below the byte threshold for removal.
    ``n_passage_words`` counts the words in all duplicate passages of over 50 words, removed or not.
    """
    docs = _texts(spark, source)
    key = row_key()
    spans = col("repeats")
    # Run the two sorts sequentially so that only one sort's shuffle files are on disk at a time.
    with releasing_shuffles(spark):
        # Compute the row key first to avoid shuffling the texts to their ranges.
        passages = find_repeated_words(docs.withColumns(key), min_words=51)
        word_counts = materialize_to_storage(
            passages.select(*key, _total_span_length(spans).alias("words")).distinct()
        )
    summary_columns = alias_columns(
        n_bytes=length(text_bytes()).cast("long"),
        n_removed=_total_span_length(spans),
        n_spans=size(spans).cast("long"),
        kept_sha256=sha2(without_spans(spans), 256),
    )
    summary_df = find_repeats(docs, min_bytes=400).select(
        "doc_id", "text", *summary_columns
    )
    return join_derived_columns(
        summary_df, word_counts, key, lambda row: {"n_passage_words": row["words"]}
    ).drop("text")


def secret_findings(spark: SparkSession, source: str) -> DataFrame:
    """Locate keys, tokens and passwords in the documents, filtering out false positives with a random forest."""
    return scan_secrets(
        read_corpus_table(spark, source),
        fit_reviewed_secret_forest(spark, source),
        path="source",
    )


def token_index(spark: SparkSession, source: str) -> DataFrame:
    """Return each document with its BPE token count and a segment tree for updating the count after edits."""
    return index_tokens(read_corpus_table(spark, source))


def sentence_pieces(spark: SparkSession, source: str) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether the encoding round-trips."""
    encoded = encode_pieces(_texts(spark, source), load_transducer(), verify=True)
    return encoded.select(
        "doc_id",
        size("piece_ids").cast("long").alias("n_pieces"),
        "round_trips",
        "piece_ids",
    )


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Compute each document's log10 probability under a recurrent model trained on six of seven folds."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % 7
    docs = _texts(spark, source).withColumn("held_out", fold.eqNullSafe(2))
    return score_documents(docs, fit_language_model(docs.filter("not held_out"))).drop(
        "text"
    )


def near_duplicate_documents(spark: SparkSession, source: str) -> DataFrame:
    """Cluster documents at 85% Jaccard similarity of five-word shingles and flag one to keep per cluster."""
    return near_duplicates(_texts(spark, source), SimilarityConfig(percent=85)).drop(
        "text"
    )


def near_duplicate_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Cluster same-label vectors at 0.93 cosine similarity, count their edges and flag one to keep per cluster."""
    clustered = near_duplicate_vectors(
        read_corpus_table(spark, source, "embeddings"), min_cosine=0.93, within="label"
    )
    return clustered.select("vec_id", "n_links", "component_id", "kept")


def packed_sequences(spark: SparkSession, source: str) -> DataFrame:
    """Assign each document's BPE tokens to positions in training sequences of 512 to 8,192 tokens."""
    return pack_documents(count_tokens(_texts(spark, source)))


def license_notices(spark: SparkSession, source: str) -> DataFrame:
    """Detect the license notices in each document."""
    return scan_licenses(read_corpus_table(spark, source))


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Compute each document's text statistics and evaluate the fixed checks and the rules learned from ``labels``."""
    docs = _texts(spark, source)
    evaluated = evaluate_quality(
        docs, fit_quality_rules(docs, read_corpus_table(spark, source, "labels"))
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated.select(
        "doc_id", *count_columns, "base_failed", "kept", "rejected_by"
    )
