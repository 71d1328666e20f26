"""Best-fit packing of documents into training sequences of several allowed lengths.

Documents are split only if they exceed the longest sequence (Ding et al., 2024). The chunks are
hash-partitioned into shards of bounded size, so every shard reflects the corpus's length distribution
and is packed independently. Only ids and lengths are shuffled.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Mapping
from types import MappingProxyType

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from holdfast.functions.aggregates import alias_columns
from holdfast.llm.corpus import materialize_to_storage
from holdfast.runtime import register_module_by_value

register_module_by_value(__name__)

# Cost in tokens of each allowed sequence length: a fixed overhead, the length, and a quadratic attention term.
DEFAULT_COSTS = MappingProxyType(
    {
        length: 32 + length + length**2 / 32_768
        for length in (512, 1024, 2048, 4096, 8192)
    }
)
CHUNKS_PER_SHARD = 10_000


def _cheapest_capacity(costs: Mapping[int, float], n_tokens: int) -> int:
    """Return the lowest-cost capacity that fits ``n_tokens``."""
    return min((cost, length) for length, cost in costs.items() if length >= n_tokens)[
        1
    ]


def _pack_best_fit(
    sizes: list[int], costs: Mapping[int, float], min_capacity: int
) -> tuple[list[tuple[int, int]], list[int]]:
    """Return each chunk's (sequence, offset) and each sequence's capacity. New sequences start at ``min_capacity`` or more."""
    by_free_space: list[tuple[int, int]] = []
    placements, token_counts = [], []
    for size in sizes:
        best_fit_index = bisect_left(by_free_space, (size, 0))
        if best_fit_index < len(by_free_space):
            free_space, sequence = by_free_space.pop(best_fit_index)
        else:
            free_space = _cheapest_capacity(costs, max(size, min_capacity))
            sequence = len(token_counts)
            token_counts.append(0)
        placements.append((sequence, token_counts[sequence]))
        token_counts[sequence] += size
        insort(by_free_space, (free_space - size, sequence))
    return placements, [
        _cheapest_capacity(costs, n_tokens) for n_tokens in token_counts
    ]


def plan_sequences(
    sizes: list[int], costs: Mapping[int, float]
) -> tuple[list[tuple[int, int]], list[int]]:
    """Return the lowest-cost best-fit plan for chunk ``sizes`` sorted in descending order.

    Each chunk goes to the open sequence it fits most tightly, or starts one at the cheapest capacity that fits.
    Each sequence is then shrunk to the cheapest capacity that holds its contents. A longer sequence can cost
    less overall once later chunks fill it, so every allowed length is tried as the minimum starting capacity.
    """
    plans = (
        _pack_best_fit(sizes, costs, min_capacity) for min_capacity in sorted(costs)
    )
    return min(plans, key=lambda plan: sum(costs[length] for length in plan[1]))


def pack_documents(
    docs: DataFrame,
    length: str = "n_tokens",
    costs: Mapping[int, float] = DEFAULT_COSTS,
    chunks_per_shard: int = CHUNKS_PER_SHARD,
) -> DataFrame:
    """Assign every token of every document to exactly one sequence, using the ``doc_id`` and ``length`` columns.

    Returns one row per chunk: ``sequence_id``, ``capacity``, ``position`` in the sequence, ``doc_id``,
    ``doc_offset`` in the document, and ``n_tokens``. The keys of ``costs`` are the allowed capacities.

    A document longer than the largest capacity is split into full chunks and a remainder. A document whose
    length is null, zero or negative gets one row with no tokens and no sequence. Ids may be null, duplicate
    rows are each packed, ties in length are broken by id, and other columns are ignored. Empty input
    returns an empty DataFrame.
    """
    costs = dict(costs)
    if not costs or min(costs) < 1:
        raise ValueError("costs needs at least one capacity, and only positive ones")
    max_capacity, total = max(costs), col("total")
    n_tokens = greatest(col(length).cast("long"), lit(0))
    doc_lengths = materialize_to_storage(
        docs.select(
            col("doc_id").cast("long"),
            *alias_columns(total=n_tokens, row=monotonically_increasing_id()),
        )
    )

    offsets = F.sequence(lit(0), greatest(total - 1, lit(0)), lit(max_capacity))
    chunks = doc_lengths.withColumn("doc_offset", explode(offsets))
    n_shards = max(1, math.ceil(chunks.count() / chunks_per_shard))
    size = least(total - col("doc_offset"), lit(max_capacity))
    shard = pmod(xxhash64("row", "doc_offset"), n_shards)

    def pack_shard(items: pa.Table) -> pa.Table:
        items = items.sort_by(
            [
                ("n_tokens", "descending"),
                ("doc_id", "ascending"),
                ("doc_offset", "ascending"),
            ]
        )
        placements, capacities = plan_sequences(
            [size for size in items["n_tokens"].to_pylist() if size], costs
        )
        shard_id = items["shard"][0].as_py()
        rows = [
            (sequence * n_shards + shard_id, capacities[sequence], position)
            for sequence, position in placements
        ]
        rows += [(None, None, None)] * (len(items) - len(rows))
        placement_columns = zip(("sequence_id", "capacity", "position"), zip(*rows))
        chunk_columns = {
            name: items[name] for name in ("doc_id", "doc_offset", "n_tokens")
        }
        return pa.table(
            {name: pa.array(values, pa.int64()) for name, values in placement_columns}
            | chunk_columns
        )

    chunks_by_shard = chunks.select(
        "doc_id", "doc_offset", *alias_columns(n_tokens=size, shard=shard)
    ).groupBy("shard")
    return chunks_by_shard.applyInArrow(
        pack_shard,
        "sequence_id long, capacity long, position long, doc_id long, doc_offset long, n_tokens long",
    )
