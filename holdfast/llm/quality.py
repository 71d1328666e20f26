"""Document quality filtering: two fixed checks, then a decision list learned from labelled documents."""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    greatest,
    lit,
    when,
    xxhash64,
)

from holdfast.functions.aggregates import alias_columns
from holdfast.llm.corpus import (
    limit_arrow_batch_size,
    unused_column_name,
    text_bytes,
    with_derived,
)
from holdfast.llm.decision_list import Rule, first_matching_rule, learn_rules
from holdfast.llm.words import distinct, hash_windows, hash_words
from holdfast.runtime import register_module_by_value

register_module_by_value(__name__)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_EXAMPLES = 50_000
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_capitals",
    "n_digits",
    "n_punctuation",
)

_REPEAT_WINDOW = 3
_SYMBOLS = b"#*$%&|<>"
_CHARACTER_CLASSES = tuple(
    char_class.encode()
    for char_class in (string.ascii_uppercase, string.digits, string.punctuation)
)
_BLANK_OR_CONTINUATION = string.whitespace.encode() + bytes(range(0x80, 0xC0))


def _count_repeated_words(words: np.ndarray) -> int:
    ngrams = hash_windows(words, _REPEAT_WINDOW)
    order = ngrams.argsort()
    ngrams = ngrams[order]
    is_duplicate = ngrams[1:] == ngrams[:-1]
    starts = np.concatenate([order[1:][is_duplicate], order[:-1][is_duplicate]])
    covered = np.zeros(len(words), bool)
    for offset in range(_REPEAT_WINDOW):
        covered[starts + offset] = True
    return np.count_nonzero(covered)


def _count(text: bytes, words: np.ndarray) -> tuple[int, ...]:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return (
        len(words),
        len(text.translate(None, _BLANK_OR_CONTINUATION)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
        len(lines),
        len(distinct(words)),
        *(
            len(text) - len(text.translate(None, char_class))
            for char_class in _CHARACTER_CLASSES
        ),
    )


def _text_counts() -> Column:
    @arrow_udf(", ".join(f"{name} long" for name in COUNT_COLUMNS))
    def count_texts(column: pa.Array) -> pa.Array:
        texts = column.to_pylist()
        counts = np.array(
            list(map(_count, texts, hash_words(texts))), np.int64
        ).reshape(-1, len(COUNT_COLUMNS))
        return pa.StructArray.from_arrays(list(counts.T), COUNT_COLUMNS)

    return count_texts(text_bytes())


def _statistics(counts: Column) -> dict[str, Column]:
    """Build the features that rules can test. All are ratios, so rules are independent of text length."""
    ratios = {
        "mean_word_length": ("word_chars", "n_words"),
        "symbols_per_word": ("n_symbols", "n_words"),
        "repeated_word_share": ("n_repeat_words", "n_words"),
        "distinct_word_share": ("n_distinct_words", "n_words"),
        "repeated_line_share": ("n_dup_lines", "n_lines"),
        "words_per_line": ("n_words", "n_lines"),
        "capital_share": ("n_capitals", "word_chars"),
        "digit_share": ("n_digits", "word_chars"),
        "punctuation_share": ("n_punctuation", "word_chars"),
    }
    return {
        name: counts[numerator] / greatest(counts[denominator], lit(1))
        for name, (numerator, denominator) in ratios.items()
    }


def _failed_check(counts: Column) -> Column:
    is_repetitive = (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
    )
    too_short = when(counts["n_words"] < MIN_WORDS, f"n_words < {MIN_WORDS}")
    return too_short.when(
        is_repetitive, f"repeated_word_share > {MAX_REPEAT_PERCENT / 100}"
    )


def _rejection_reason(counts: Column, rules: Sequence[Rule]) -> Column:
    return coalesce(
        _failed_check(counts), first_matching_rule(rules, _statistics(counts))
    )


def fit_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> list[Rule]:
    """Learn rules that reject documents whose ``quality`` in ``labels`` is 0.

    Samples at most ``max_examples`` labelled documents by a hash of the id, then excludes those that
    already fail a fixed check. Labels with a null id or quality and ids with conflicting labels are
    ignored, and duplicate rows count once. Returns no rules unless both classes are present.
    """
    limit_arrow_batch_size(docs.sparkSession)
    labels_by_doc = (
        labels.select("doc_id", (col("quality").cast("int") == 0).alias("bad"))
        .dropna()
        .groupBy("doc_id")
    )
    consistent_labels = (
        labels_by_doc.agg(*alias_columns(bad=F.max("bad"), always=F.min("bad")))
        .where("bad = always")
        .drop("always")
    )
    sampled_labels = consistent_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    labelled = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")

    doc_features = with_derived(
        labelled,
        _text_counts(),
        lambda counts: {"failed": _failed_check(counts), **_statistics(counts)},
    )
    passed = (
        doc_features.where(col("failed").isNull()).drop("text", "failed").distinct()
    )
    examples = (
        passed.orderBy(xxhash64(*passed.columns))
        .limit(max_examples)
        .drop("doc_id")
        .toArrow()
        .to_pandas()
    )
    return learn_rules(examples.drop(columns="bad"), examples["bad"])


def evaluate_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the ``COUNT_COLUMNS``, ``base_failed``, ``kept`` and ``rejected_by`` (the first failed check or matching rule).

    ``word_chars`` counts code points in words, ``n_symbols`` the characters ``#*$%&|<>``, ``n_dup_lines``
    non-blank lines that duplicate an earlier line, and ``n_repeat_words`` words inside trigrams that occur
    more than once. The fixed checks reject texts with fewer than 50 words or more than 50% repeated words.

    Each row is evaluated independently on its full text, with no shuffle, so null ids and duplicate rows
    are allowed. A null text is treated as empty and rejected. Existing columns with the added names are
    replaced. Empty input returns an empty DataFrame.
    """
    limit_arrow_batch_size(docs.sparkSession)

    def build_columns(counts: Column) -> dict[str, Column]:
        reason = _rejection_reason(counts, rules)
        status_columns = {
            "base_failed": _failed_check(counts).isNotNull(),
            "kept": reason.isNull(),
            "rejected_by": reason,
        }
        return {name: counts[name] for name in COUNT_COLUMNS} | status_columns

    return with_derived(docs, _text_counts(), build_columns)


def drop_low_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with their original columns unchanged."""
    limit_arrow_batch_size(docs.sparkSession)
    flag_column = unused_column_name(docs, "_kept")
    evaluated = with_derived(
        docs,
        _text_counts(),
        lambda counts: {flag_column: _rejection_reason(counts, rules).isNull()},
    )
    return evaluated.where(flag_column).drop(flag_column)
