"""Tests for MinHash deduplication, checked against brute-force pairwise Jaccard similarity of shingle sets."""

from __future__ import annotations

from itertools import combinations
from random import Random

import pytest

from holdfast.llm import jobs, jobs_sql, minhash
from holdfast.llm.components import connected_components
from holdfast.llm.minhash import SimilarityConfig, drop_near_duplicates, near_duplicates
from tests.comparison import assert_same_rows, rows
from tests.llm.texts import (
    COLLIDING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    find_connected_components,
    prose,
    replace_words,
    split_words,
)


def brute_force_dedup(docs: list[tuple], threshold_percent: int) -> list[tuple]:
    tokenized = [split_words(text, lower=True) for _, text in docs]
    shingle_sets = [
        (
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
            if words
            else set()
        )
        for words in tokenized
    ]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j)
        for (i, left), (j, right) in pairs
        if left and 100 * len(left & right) >= threshold_percent * len(left | right)
    ]
    component_ids = [
        min({docs[idx][0] for idx in component} - {None}, default=None)
        for component in find_connected_components(len(docs), edges)
    ]
    return [
        (*doc, len(shingles), component_id, doc[0] == component_id)
        for doc, shingles, component_id in zip(
            docs, shingle_sets, component_ids, strict=True
        )
    ]


def test_clusters_chains_and_borderline_pairs_match_brute_force(documents, as_at_scale):
    rng = Random(5)
    base_text = prose("borderline", 130)
    boundary_words = prose("edge", 104).split()
    texts = [
        replace_words(
            base_text, *rng.sample(range(130), rng.randint(1, 3)), word=f"w{n}-"
        )
        for n in range(70)
    ]
    texts += [
        replace_words(prose("chain", 100), *range(5, 5 + 6 * n, 6)) for n in range(15)
    ]
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:89]),
        " ".join(boundary_words[16:]),
    ]
    texts += [
        "Few Words",
        "few\n\twords ",
        "few words more",
        "É",
        "é",
        *[prose(n, 60) for n in range(20)],
    ]
    docs = list(zip(rng.sample(range(1000), len(texts)), texts, strict=True))
    assert_same_rows(
        near_duplicates(documents(*docs), SimilarityConfig(85, block_rows=8)),
        brute_force_dedup(docs, 85),
    )


def test_large_cluster_with_near_misses_generates_few_candidate_pairs(
    documents, monkeypatch
):
    original_confirmed = minhash._confirmed
    candidate_dfs = []
    monkeypatch.setattr(
        minhash,
        "_confirmed",
        lambda *args: candidate_dfs.append(args[0]) or original_confirmed(*args),
    )
    base_text, rng = prose("hot", 150), Random(1)
    duplicates = [
        replace_words(base_text, n % 150, word=f"w{n}-") for n in range(1_000)
    ]
    near_misses = [
        replace_words(base_text, *rng.sample(range(5, 145, 5), 3), word=f"m{n}-")
        for n in range(500)
    ]
    result_df = near_duplicates(
        documents(*enumerate(duplicates + near_misses)), SimilarityConfig(85)
    )
    assert_same_rows(
        result_df.select("component_id"), zip([0] * 1_000 + list(range(1_000, 1_500)))
    )
    assert sum(pairs_df.count() for pairs_df in candidate_dfs) < 3 * 1_500


def test_handles_edge_case_rows_and_column_name_collisions(odd_docs):
    result_df = near_duplicates(odd_docs.withColumn("n_shingles", odd_docs.text))
    expected = [
        (*row[:2], *["mine"] * len(COLLIDING_COLUMN_NAMES), *row[2:])
        for row in brute_force_dedup(EDGE_CASE_ROWS, 80)
    ]
    assert_same_rows(result_df, expected)


def test_keeps_one_row_per_cluster_despite_ties(documents):
    tied_text = prose("tied", 200)
    null_id_text = prose("unnamed", 200)
    docs = [
        (3, tied_text),
        (3, tied_text),
        (3, replace_words(tied_text, 9)),
        (4, tied_text),
        (None, tied_text),
        (None, null_id_text),
        (None, null_id_text),
    ]
    empty_docs = [(8, ""), (8, ""), (9, None)]
    input_df = documents(*docs, *empty_docs).selectExpr(
        "*", "map(1, 2) as _value", "1 as node"
    )
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id"), [(3,), (None,), (8,), (8,), (9,)]
    )


def test_handles_empty_input(documents):
    assert rows(near_duplicates(documents())) == []


def test_collision_threshold_increases_with_similarity():
    assert [
        SimilarityConfig(percent).collisions_needed() for percent in (80, 85, 100)
    ] == [34, 39, 64]
    with pytest.raises(ValueError, match="cannot find"):
        SimilarityConfig(percent=5)


def test_connected_components_handles_long_path_star_and_cycles(table):
    edges = (
        [(n, n + 1) for n in range(40)]
        + [(999, n) for n in range(100, 400)]
        + [(50, 50), (60, 61), (61, 60)]
    )
    expected = (
        [(n, 0) for n in range(1, 41)]
        + [(n, 100) for n in (*range(101, 400), 999)]
        + [(61, 60)]
    )
    assert_same_rows(connected_components(table("a long, b long", *edges)), expected)


def test_job_matches_reference_sql(spark, medium, sql_rows):
    expected = sql_rows(medium, jobs_sql.NEAR_DUPLICATE_DOCUMENTS_SQL)
    assert_same_rows(jobs.near_duplicate_documents(spark, medium), expected)
