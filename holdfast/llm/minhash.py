"""Near-duplicate detection using an inverted index join on MinHash signature coordinates.

Each distinct text is indexed by the 64 coordinate-value pairs of its signature. Two texts are
candidates if enough of these collide, and get an edge if their full shingle sets meet the Jaccard threshold.

- *Prefix filtering.* With postings ordered rarest first, a candidate pair must collide within the first
  ``64 - threshold + 1`` of both texts. Only those posting lists are joined. Collisions in longer lists
  are counted from a signature sketch, and texts that share no prefix posting are dropped early.
- *Component pruning.* Each text is first compared with the leader (most typical text) of each of its
  posting lists, which connects a near-duplicate cluster in linear work. The join then skips pairs within
  each list's largest component, and all other connected pairs. The rest is split into tiles of bounded size.

Similar texts below the threshold still collide in those tiles. A parity bitmap of each shingle set
rejects nearly all of these false positives during the join, so they are never materialized.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_overlap,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    first,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from holdfast.functions.aggregates import alias_columns
from holdfast.llm.components import connected_components, with_component
from holdfast.llm.corpus import (
    join_derived_columns,
    limit_arrow_batch_size,
    unused_column_name,
    materialize_to_storage,
    text_bytes,
    with_group_aggregates,
)
from holdfast.llm.words import distinct, hash_windows, hash_words, mix64
from holdfast.operators.reshape import explode_rows
from holdfast.runtime import run_concurrently, register_module_by_value

register_module_by_value(__name__)

COORDINATES = 64

# Bits kept per coordinate in the sketch. Truncation can only add collisions, never remove them.
_SKETCH_BITS = 8
_PARITY_BITS = 2048
_PERMUTATIONS = mix64(np.arange(1, COORDINATES + 1, dtype=np.uint64))[:, None] | 1
_SHINGLES_AT_ONCE = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Attributes:
        percent: minimum Jaccard similarity of two shingle sets, as a percentage.
        shingle_words: number of words per shingle. A shorter text forms a single shingle.
        miss_chance: maximum false negative probability for a pair at exactly ``percent`` similarity.
        block_rows: approximate number of texts or postings a task compares at a time. Does not affect results.
    """

    percent: int = 80
    shingle_words: int = 5
    miss_chance: float = 1e-6
    block_rows: int = 256

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or self.collisions_needed() < 1
        ):
            raise ValueError(
                f"{COORDINATES} coordinates cannot find the pairs of {self}"
            )

    def collisions_needed(self) -> int:
        jaccard, cumulative_prob = self.percent / 100, 0.0
        for count in range(COORDINATES):
            cumulative_prob += (
                math.comb(COORDINATES, count)
                * jaccard**count
                * (1 - jaccard) ** (COORDINATES - count)
            )
            if cumulative_prob > self.miss_chance:
                return count
        return COORDINATES


def _shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    for words in hash_words(text.lower() for text in texts.to_pylist()):
        yield (
            distinct(hash_windows(words, min(width, len(words))))
            if len(words)
            else words
        )


def _signature(shingles: np.ndarray) -> np.ndarray:
    """Compute the MinHash signature. Each entry encodes both the coordinate and its minimum hash."""
    min_hashes = np.full(COORDINATES, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), _SHINGLES_AT_ONCE):
        min_hashes = np.minimum(
            min_hashes,
            (shingles[start : start + _SHINGLES_AT_ONCE] * _PERMUTATIONS).min(axis=1),
        )
    return mix64(min_hashes ^ _PERMUTATIONS[:, 0]).view(np.int64)


def _sketch(signature: np.ndarray) -> np.ndarray:
    """Pack the low bits of all coordinates into bit planes, with one 64-bit integer per bit position."""
    bits = (
        signature.astype(np.uint8) >> np.arange(_SKETCH_BITS, dtype=np.uint8)[:, None]
        & 1
    )
    return np.packbits(bits).view(np.int64)


def _parity_bitmap(shingles: np.ndarray) -> np.ndarray:
    """Build a bitmap in which every shingle flips one bit (Sandes et al., 2020)."""
    flip_counts = np.bincount(
        (shingles % _PARITY_BITS).view(np.int64), minlength=_PARITY_BITS
    )
    return np.packbits(flip_counts.astype(np.uint8) & 1).view(np.int64)


def _compute_signatures(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shingle_sets = list(_shingle_sets(batch["text"], width))
        signatures = list(map(_signature, shingle_sets))
        derived_columns = {
            "n_shingles": list(map(len, shingle_sets)),
            "signature": signatures,
            "sketch": list(map(_sketch, signatures)),
            "parity": list(map(_parity_bitmap, shingle_sets)),
        }
        yield pa.record_batch(
            {name: batch[name] for name in ("doc_id", "hash_1", "hash_2")}
            | derived_columns
        )


def _text_key() -> dict[str, Column]:
    return {"hash_1": xxhash64(lit(1), "text"), "hash_2": xxhash64(lit(2), "text")}


def _distinct_text_nodes(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per distinct text, with a ``node`` id, its smallest ``doc_id`` and its signature."""
    texts = docs.select(
        col("doc_id").cast("long"), *alias_columns(**_text_key(), text=text_bytes())
    )
    array_columns = ("signature", "sketch", "parity")
    schema = "doc_id long, hash_1 long, hash_2 long, n_shingles long" + "".join(
        f", {name} array<long>" for name in array_columns
    )
    signatures = texts.mapInArrow(
        partial(_compute_signatures, similarity.shingle_words), schema
    )
    first_values = [first(name).alias(name) for name in ("n_shingles", *array_columns)]
    nodes = (
        signatures.filter("n_shingles > 0")
        .groupBy(*_text_key())
        .agg(F.min("doc_id").alias("doc_id"), *first_values)
    )
    return materialize_to_storage(
        nodes.withColumn("node", monotonically_increasing_id())
    )


def _shared_prefix_postings(
    nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the nodes that share a prefix posting, with those postings (rarest first) and a ``typical`` score."""
    prefix_length = COORDINATES - similarity.collisions_needed() + 1
    posting = explode("signature").alias("posting")
    posting_counts = (
        nodes.select("node", posting)
        .groupBy("posting")
        .agg(*alias_columns(texts=F.count("*"), node=F.max("node")))
    )
    isolated_nodes = (
        posting_counts.filter("texts = 1")
        .groupBy("node")
        .count()
        .filter(col("count") >= prefix_length)
    )
    # Referencing the node column here too lets both uses of the counts share one shuffle.
    shared_postings = posting_counts.filter("texts > 1 and node >= 0").drop("node")

    postings = (
        nodes.join(isolated_nodes, "node", "left_anti")
        .select("node", posting)
        .join(shared_postings, "posting")
    )
    rarest_first = sort_array(collect_list(struct("texts", "posting")))["posting"]
    prefix = F.slice(
        rarest_first, 1, (prefix_length - COORDINATES + F.count("*")).cast("int")
    )
    prefixes = postings.groupBy("node").agg(
        *alias_columns(prefix=prefix, typical=F.sum(log("texts")))
    )
    return materialize_to_storage(prefixes.join(nodes.drop("signature"), "node"))


def _with_leaders(prefixes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Add ``leaders``, the most typical node in each of a text's posting lists, and a ``block`` key grouping similar texts."""
    postings = prefixes.select("node", "typical", explode("prefix").alias("posting"))
    postings_with_stats = with_group_aggregates(
        postings, "posting", best=F.max(struct("typical", "node")), texts=F.count("*")
    )
    primary_list = F.max(struct("best", "texts"))
    block = xxhash64(
        primary_list["best"],
        pmod(xxhash64("node"), ceil(primary_list["texts"] / similarity.block_rows)),
    )
    node_leaders = (
        postings_with_stats.filter("texts > 1")
        .groupBy("node")
        .agg(*alias_columns(leaders=collect_set("best.node"), block=block))
    )
    return materialize_to_storage(prefixes.join(node_leaders, "node"))


def _select_representative_rows(
    docs: DataFrame, representatives: DataFrame, name: str
) -> DataFrame:
    """Return one row of ``docs`` per id and text in ``representatives``, adding the matched row as the struct ``name``."""
    representative = col(name)
    join_conditions = [
        col("doc_id").eqNullSafe(representative["doc_id"]),
        *[key == representative[key_name] for key_name, key in _text_key().items()],
    ]
    return docs.join(
        representatives.select(struct("*").alias(name)), join_conditions
    ).dropDuplicates([name])


def _sketches_collide(similarity: SimilarityConfig) -> Column:
    """Check whether the sketches of texts ``a`` and ``b`` match on enough coordinates."""
    plane_diffs = [
        col("a.sketch")[bit].bitwiseXOR(col("b.sketch")[bit])
        for bit in range(_SKETCH_BITS)
    ]
    mismatch_mask = reduce(lambda acc, other: acc.bitwiseOR(other), plane_diffs)
    return COORDINATES - bit_count(mismatch_mask) >= similarity.collisions_needed()


def _passes_parity_filter(similarity: SimilarityConfig) -> Column:
    """Return false only if ``a`` and ``b`` cannot be similar: each differing parity bit implies an unshared shingle."""
    mismatch_counts = zip_with(
        "a.parity", "b.parity", lambda bits, other: bit_count(bits.bitwiseXOR(other))
    )
    hamming_distance = aggregate(mismatch_counts, lit(0), lambda acc, x: acc + x)
    total_shingles = col("a.n_shingles") + col("b.n_shingles")
    return (100 + similarity.percent) * hamming_distance <= (
        100 - similarity.percent
    ) * total_shingles


def _filter_candidate_pairs(
    pairs: DataFrame, is_new: Column, similarity: SimilarityConfig
) -> DataFrame:
    candidates = pairs.filter(
        _sketches_collide(similarity) & is_new & _passes_parity_filter(similarity)
    )
    return candidates.select(
        *alias_columns(
            visitor=col("a.node"), resident=col("b.node"), block=col("b.block")
        )
    )


def _pairs_with_leaders(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    members_by_leader = members.withColumn("leader", explode("leaders")).alias("b")
    pairs = members.alias("a").join(members_by_leader, expr("a.node = b.leader"))
    return _filter_candidate_pairs(pairs, expr("a.node != b.node"), similarity)


def _pairs_across_components(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each candidate pair that spans two components once, from the first posting list the pair shares."""
    postings = members.select(
        "node", "component", posexplode("prefix").alias("rank", "posting")
    )
    component_counts = postings.groupBy("posting", "component").count()
    posting_lists = component_counts.groupBy("posting").agg(
        F.max(struct("count", "component"))["component"].alias("largest"),
        ceil(F.sum("count") / similarity.block_rows).alias("rows"),
        ceil((F.sum("count") - F.max("count")) / similarity.block_rows).alias(
            "columns"
        ),
    )
    # Most posting lists are a single component by now, so only join sketches onto the remaining ones.
    unresolved = postings.join(
        materialize_to_storage(posting_lists.filter("columns > 0")), "posting"
    ).join(members.drop("component"), "node")
    postings = unresolved.withColumn("earlier", F.slice("prefix", 1, col("rank")))

    def assign_tiles(
        df: DataFrame, hashed_axis: str, replicated_axis: str
    ) -> DataFrame:
        replicated = df.withColumn(
            replicated_axis, explode(sequence(lit(0), col(replicated_axis) - 1))
        )
        return replicated.withColumn(hashed_axis, pmod(xxhash64("node"), hashed_axis))

    outside_largest = assign_tiles(
        postings.filter("component != largest"), "columns", "rows"
    ).alias("a")
    pairs = outside_largest.join(
        assign_tiles(postings, "rows", "columns").alias("b"),
        ["posting", "rows", "columns"],
    )
    is_cross_component = expr("b.component = b.largest or a.component < b.component")
    return _filter_candidate_pairs(
        pairs,
        is_cross_component & ~arrays_overlap("a.earlier", "b.earlier"),
        similarity,
    )


def _meets_jaccard_threshold(
    shingles: np.ndarray, other: np.ndarray, percent: int
) -> bool:
    merged = np.concatenate([shingles, other])
    merged.sort(kind="stable")
    intersection_size = np.count_nonzero(merged[1:] == merged[:-1])
    return 100 * intersection_size >= percent * (len(merged) - intersection_size)


def _verify_candidate_blocks(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Verify each block by buffering its build side and streaming its probe side, skipping pairs already connected."""
    current_block, build_shingles, components = None, {}, {}
    for batch in batches:
        edges = []
        rows = zip(*(batch[name].to_pylist() for name in ("block", "node", "partners")))
        for (block, node, partners), shingles in zip(
            rows, _shingle_sets(batch["text"], similarity.shingle_words)
        ):
            if block != current_block:
                current_block, build_shingles, components = block, {}, {}
            if not partners:
                build_shingles[node], components[node] = shingles, node
                continue
            matched_components = set()
            for partner in partners:
                if components[
                    partner
                ] not in matched_components and _meets_jaccard_threshold(
                    shingles, build_shingles[partner], similarity.percent
                ):
                    matched_components.add(components[partner])
                    edges.append((node, partner))
            if len(matched_components) > 1:
                merged_component = min(matched_components)
                components = {
                    build_node: (
                        merged_component
                        if component in matched_components
                        else component
                    )
                    for build_node, component in components.items()
                }
        endpoints = np.array(edges, np.int64).reshape(-1, 2)
        yield pa.record_batch({"node": endpoints[:, 0], "other": endpoints[:, 1]})


def _confirmed(
    candidates: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return verified edges connecting all similar candidates. A text is shuffled once to each block it probes."""
    pair_sides = explode_rows(
        {"node": col("resident"), "visits": lit(False)},
        {"node": col("visitor"), "visits": lit(True)},
    )
    # Which edges are skipped depends on the order, so sort to keep task retries deterministic.
    partners = sort_array(collect_list(when(col("visits"), col("resident")))).alias(
        "partners"
    )
    block_nodes = (
        candidates.select("block", "resident", pair_sides)
        .groupBy("block", "node", "visits")
        .agg(partners)
    )
    sorted_blocks = (
        block_nodes.join(texts, "node")
        .repartition("block")
        .sortWithinPartitions("block", "visits", "node")
    )
    return sorted_blocks.mapInArrow(
        partial(_verify_candidate_blocks, similarity), "node long, other long"
    )


def _cluster_texts(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each distinct non-blank text with the ``first`` document of its near-duplicate cluster."""
    limit_arrow_batch_size(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    nodes = _distinct_text_nodes(docs, similarity)
    prefixes = _shared_prefix_postings(nodes, similarity)
    candidate_docs = _select_representative_rows(
        docs, prefixes.select("node", "doc_id", *_text_key()), "own"
    )
    members, texts = run_concurrently(
        docs.sparkSession,
        lambda: _with_leaders(prefixes, similarity),
        lambda: materialize_to_storage(
            candidate_docs.select("own.node", text_bytes().alias("text"))
        ),
    )

    leader_components = connected_components(
        _confirmed(_pairs_with_leaders(members, similarity), texts, similarity)
    )
    cross_component_edges = _confirmed(
        _pairs_across_components(
            with_component(members, leader_components), similarity
        ),
        texts,
        similarity,
    )
    components = connected_components(leader_components.union(cross_component_edges))
    clustered = with_component(
        nodes.select("node", "doc_id", "n_shingles", *_text_key()), components
    )
    sort_key = struct(
        col("doc_id").isNull().alias("unnamed"), "doc_id", *_text_key(), "node"
    )
    return with_group_aggregates(clustered, "component", first=F.min(sort_key))


def near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the cluster's smallest ``doc_id``) and ``kept`` (whether the row has that id).

    Texts are compared by their sets of word shingles, after ASCII lowercasing. Shingles are 64-bit hashes.
    There are no false positives, and a true match is missed with probability at most ``similarity.miss_chance``.

    All rows and columns are preserved, except that columns with these three names are replaced. Null and
    blank texts match nothing, and texts are never truncated. Rows are matched on text alone, so ids need
    not be unique and duplicate rows get the same result. ``component_id`` is null only if every id in the
    component is null. Empty input returns an empty DataFrame.
    """

    def build_columns(cluster: Column) -> dict[str, Column]:
        component = when(cluster.isNull(), col("doc_id")).otherwise(
            cluster["first"]["doc_id"]
        )
        n_shingles = coalesce(cluster["n_shingles"], lit(0))
        return {
            "n_shingles": n_shingles,
            "component_id": component,
            "kept": col("doc_id").eqNullSafe(component),
        }

    return join_derived_columns(
        docs, _cluster_texts(docs, similarity), _text_key(), build_columns
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row, with the smallest id, from each cluster found by :func:`near_duplicates`.

    This also holds for tied ids, null ids and duplicate rows. Rows with null or blank text are all kept.
    """
    temp_column = unused_column_name(docs)
    representatives = (
        _cluster_texts(docs, similarity)
        .filter("node = first.node")
        .select("doc_id", *_text_key())
    )
    blank_docs = docs.filter(~coalesce(col("text").rlike(r"\S"), lit(False)))
    return (
        _select_representative_rows(docs, representatives, temp_column)
        .drop(temp_column)
        .union(blank_docs)
    )
