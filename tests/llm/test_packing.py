"""Tests that sequence packing places every token exactly once, respects capacities and keeps cost low."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql import Row
from pyspark.sql.functions import lit

from holdfast.llm import jobs
from holdfast.llm.packing import DEFAULT_COSTS, pack_documents, plan_sequences
from tests.comparison import assert_same_rows, rows

LENGTHS_SCHEMA = "doc_id long, n_tokens long"


def assert_valid_packing(
    chunks: list[Row], doc_lengths: dict[int, int], capacities: list[int]
) -> float:
    """Assert that chunks cover their documents and sequences without gaps or overlaps, and return capacity utilization."""
    tokens_by_doc = defaultdict(int)
    tokens_by_sequence = defaultdict(int)
    capacity_by_sequence = {}
    for chunk in sorted(chunks, key=lambda chunk: chunk.doc_offset):
        assert (
            chunk.doc_offset == tokens_by_doc[chunk.doc_id]
            and chunk.doc_offset % max(capacities) == 0
        )
        tokens_by_doc[chunk.doc_id] += chunk.n_tokens
    for chunk in sorted(chunks, key=lambda chunk: chunk.position):
        assert chunk.position == tokens_by_sequence[chunk.sequence_id]
        assert chunk.capacity == capacity_by_sequence.setdefault(
            chunk.sequence_id, chunk.capacity
        )
        tokens_by_sequence[chunk.sequence_id] += chunk.n_tokens
    assert tokens_by_doc == doc_lengths
    assert all(
        capacity_by_sequence[sequence_id]
        == min(size for size in capacities if size >= n_tokens)
        for sequence_id, n_tokens in tokens_by_sequence.items()
    )
    return sum(tokens_by_sequence.values()) / sum(capacity_by_sequence.values())


def test_uses_best_fit_placement_and_shrinks_last_sequence():
    placements, capacities = plan_sequences([12, 9, 9, 7, 3, 2], {4: 10, 20: 20})
    assert placements == [
        (0, 0),
        (1, 0),
        (1, 9),
        (0, 12),
        (2, 0),
        (1, 18),
    ] and capacities == [20, 20, 4]


def test_selects_sequence_capacities_by_cost():
    assert plan_sequences([4] * 4, {4: 5, 16: 16})[1] == [16]
    assert plan_sequences([4] * 4, {4: 3, 16: 16})[1] == [4] * 4
    assert plan_sequences([4], {4: 9, 16: 8})[1] == [16]


def test_sharded_packing_has_high_utilization_with_skewed_lengths(table, as_at_scale):
    random_lengths = (
        (np.random.default_rng(1).lognormal(6.3, 1.2, 4_000) + 1).astype(int).tolist()
    )
    doc_lengths = dict(enumerate(random_lengths + [300] * 2_000))
    chunks = pack_documents(
        table(LENGTHS_SCHEMA, *doc_lengths.items()), chunks_per_shard=1_000
    ).collect()
    assert assert_valid_packing(chunks, doc_lengths, list(DEFAULT_COSTS)) > 0.98


def test_handles_edge_case_rows_column_name_collisions_and_empty_input(table):
    docs_df = table(
        LENGTHS_SCHEMA, (1, None), (2, 0), (3, -4), (None, 3), (4, 5), (4, 5), (5, 21)
    )
    input_df = docs_df.withColumns(
        {
            name: lit("mine")
            for name in ("row", "shard", "total", "doc_offset", "capacity")
        }
    )
    result_df = pack_documents(input_df, costs={4: 5, 10: 10}).drop("sequence_id")
    unpacked_rows = [(None, None, doc_id, 0, 0) for doc_id in (1, 2, 3)]
    packed_rows = [
        (10, 0, 5, 0, 10),
        (10, 0, 5, 10, 10),
        (10, 0, 4, 0, 5),
        (10, 5, 4, 0, 5),
    ]
    packed_rows += [(4, 0, None, 0, 3), (4, 3, 5, 20, 1)]
    assert_same_rows(result_df, unpacked_rows + packed_rows)
    assert rows(pack_documents(table(LENGTHS_SCHEMA))) == []


def test_job_packs_every_token(spark, medium):
    doc_lengths = dict(
        rows(jobs.token_index(spark, medium).select("doc_id", "n_tokens"))
    )
    assert (
        assert_valid_packing(
            jobs.packed_sequences(spark, medium).collect(),
            doc_lengths,
            list(DEFAULT_COSTS),
        )
        > 0.98
    )
