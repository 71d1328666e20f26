"""Tests for quality filtering: hand-computed text statistics, and rules learned from synthetic and real labels."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql.functions import avg, col

from holdfast.llm import jobs, jobs_sql
from holdfast.llm.corpus import read_corpus_table
from holdfast.llm.decision_list import Condition, Rule, first_matching_rule, learn_rules
from holdfast.llm.quality import drop_low_quality, fit_quality_rules, evaluate_quality
from tests.comparison import assert_same_rows, rows, values
from tests.llm.texts import COLLIDING_COLUMN_NAMES, EDGE_CASE_ROWS, prose, split_words

LABELS_SCHEMA = "doc_id long, quality int"


def test_text_statistics_match_hand_computed_values(documents):
    texts = [
        "a b c x a b c",
        "a a a a",
        "é# <b>\n \n \né# <b>\né# <b>\r",
        "A b c a b c",
        "no break\x1f",
    ]
    expected = [
        (7, 7, 0, 0, 6),
        (4, 4, 0, 0, 4),
        (6, 15, 9, 1, 6),
        (6, 6, 0, 0, 0),
        (1, 9, 0, 0, 0),
    ]
    evaluated_df = evaluate_quality(documents(*enumerate(texts)), []).orderBy("doc_id")
    assert (
        rows(
            evaluated_df.select(
                "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
            )
        )
        == expected
    )


def test_base_checks_at_threshold_boundaries(documents):
    texts = [
        prose(1, 49),
        prose(1, 50),
        prose(1, 30) + " no" * 30,
        prose(1, 30) + " no" * 31,
    ]
    evaluated_df = evaluate_quality(documents(*enumerate(texts)), []).orderBy("doc_id")
    assert rows(evaluated_df.select("base_failed", "kept")) == [
        (True, False),
        (False, True),
        (False, True),
        (True, False),
    ]


def test_recovers_ground_truth_rules_despite_label_noise():
    rng = np.random.default_rng(6)
    examples = pd.DataFrame(rng.random((8_000, 4)), columns=["a", "b", "c", "idle"])
    true_labels = (examples.a > 0.9) | ((examples.b <= 0.3) & (examples.c > 0.6))
    rules = learn_rules(
        examples[:4_000], (true_labels ^ (rng.random(8_000) < 0.02))[:4_000]
    )
    predictions = np.any([rule.holds(examples[4_000:]) for rule in rules], axis=0)
    assert (predictions == true_labels[4_000:]).mean() > 0.99 and len(rules) <= 4


def test_learns_no_rules_from_random_labels():
    rng = np.random.default_rng(7)
    assert (
        learn_rules(
            pd.DataFrame({"a": rng.random(3_000)}), pd.Series(rng.random(3_000) < 0.1)
        )
        == []
    )


def test_reports_first_matching_rule(table):
    rules = [
        Rule((Condition("x", True, 1), Condition("x", False, 2))),
        Rule((Condition("x", True, 0.5),)),
    ]
    result_df = table("x double", (0.5,), (1.0,), (2.0,)).select(
        first_matching_rule(rules, {"x": col("x")})
    )
    assert values(result_df) == [None, "x > 0.5", "x > 1 and x <= 2"]


def test_rules_generalize_to_held_out_documents(spark, large):
    docs_df = read_corpus_table(spark, large)
    labels_df = read_corpus_table(spark, large, "labels")
    rules = fit_quality_rules(
        docs_df, labels_df.where("doc_id % 2 = 0"), max_examples=1_000
    )
    evaluated_df = evaluate_quality(
        docs_df.join(labels_df.where("doc_id % 2 = 1"), "doc_id"), rules
    ).where("not base_failed")
    pass_rate_by_label = dict(
        rows(evaluated_df.groupBy("quality").agg(avg(col("kept").cast("int"))))
    )
    assert pass_rate_by_label[1] > 0.99 and pass_rate_by_label[0] < 0.05


def test_handles_edge_case_rows_labels_and_column_name_collisions(odd_docs, table):
    rules = fit_quality_rules(
        odd_docs,
        table(
            LABELS_SCHEMA, (None, 0), (6, None), (6, 1), (6, 1), (7, 0), (7, 1), (99, 0)
        ),
    )
    assert rules == []
    expected = [
        (*row, *["mine"] * len(COLLIDING_COLUMN_NAMES))
        for row in EDGE_CASE_ROWS
        if len(split_words(row[1])) >= 50
    ]
    assert_same_rows(drop_low_quality(odd_docs, rules), expected)
    evaluated_df = evaluate_quality(
        odd_docs.withColumn("n_words", odd_docs.text), rules
    )
    assert_same_rows(
        evaluated_df.select("doc_id", "n_words"),
        [(doc_id, len(split_words(text))) for doc_id, text in EDGE_CASE_ROWS],
    )


def test_handles_empty_input(documents, table):
    assert (
        rows(
            evaluate_quality(
                documents(), fit_quality_rules(documents(), table(LABELS_SCHEMA))
            )
        )
        == []
    )


def test_job_matches_reference_sql(spark, medium, sql_rows):
    result_df = jobs.quality_verdicts(spark, medium).drop("kept", "rejected_by")
    assert_same_rows(result_df, sql_rows(medium, jobs_sql.QUALITY_COUNTS_SQL))
