"""Score whole documents with a GRU language model trained on the corpus itself.

Tokens are ASCII-lowercased words, plus one end token per text. The network predicts symbols (word
classes): the most frequent words have a dedicated symbol, and the rest are bucketed by their last two
bytes. A word's probability given its symbol comes from exact, add-one smoothed counts, so the model is
a normalized distribution over the whole vocabulary plus one unknown word per suffix bucket. The counts
remain in a Spark table.

Training is a single epoch, split into a few rounds of increasing size. In each round, every task trains
from the same weights on its own partition using truncated backpropagation, and Spark averages the
results (McDonald et al., 2010). Texts are never shuffled.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    log10,
    pmod,
    xxhash64,
)

from holdfast.functions.aggregates import alias_columns
from holdfast.llm.corpus import (
    join_derived_columns,
    limit_arrow_batch_size,
    row_key,
    materialize_to_storage,
    text_bytes,
)
from holdfast.llm.gru import (
    END,
    Adam,
    ModelShape,
    Weights,
    initial_weights,
    iter_forward_passes,
)
from holdfast.llm.words import SUFFIX_BUCKETS, hash_words
from holdfast.runtime import register_module_by_value

register_module_by_value(__name__)

# Tasks only receive words with a relative frequency of at least 1 / MAX_COMMON_WORDS, which caps their number.
MAX_COMMON_WORDS = 1 << 22

_END_WORD = 0
# Per training round: (exclusive end of its range within the 64 document hash buckets, learning rate).
_SCHEDULE = ((2, 0.02), (8, 0.02), (24, 0.01), (64, 0.004))
_WEIGHT_PARTS = 64
_TOKENS_AT_ONCE = 1 << 22
_TRAINING_LANES, _SCORING_LANES = 256, 512
_SHORTEST_LANE = 1024
_SCORING_WINDOW_TOKENS = 8192


class Vocabulary(NamedTuple):
    """The end token, then the common words by descending count. ``masses`` holds each symbol's smoothed count."""

    words: pd.Index
    counts: np.ndarray
    masses: np.ndarray

    def encode(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's index in ``words`` (-1 for a rare word) and its symbol."""
        indices = self.words.get_indexer(tokens)
        n_dedicated = len(self.masses) - SUFFIX_BUCKETS
        return indices, np.where(
            (indices >= 0) & (indices < n_dedicated),
            indices,
            n_dedicated + (tokens & SUFFIX_BUCKETS - 1),
        ).astype(np.uint16)


@dataclass(frozen=True)
class LanguageModel:
    """A model fitted by :func:`fit_language_model`. ``rare_words`` holds the counts of words not in ``vocabulary``."""

    n_tokens: int
    n_distinct: int
    vocabulary: Vocabulary
    rare_words: DataFrame
    shape: ModelShape
    weights: np.ndarray


def _tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize a batch and return the concatenated tokens and the token count of each text."""
    hashed_texts = list(hash_words(text.lower() for text in batch["text"].to_pylist()))
    end_token = np.uint64([_END_WORD])
    stream = np.concatenate(
        [part for words in hashed_texts for part in (words, end_token)]
    )
    return stream.view(np.int64), np.array([len(words) + 1 for words in hashed_texts])


def _batch_by_token_count(items: Iterable[tuple]) -> Iterator[list[tuple]]:
    """Group tuples whose first element is a token array into transposed batches of a few million tokens."""
    buffer, n_tokens = [], 0
    for item in items:
        buffer.append(item)
        n_tokens += len(item[0])
        if n_tokens >= _TOKENS_AT_ONCE:
            yield list(zip(*buffer))
            buffer, n_tokens = [], 0
    if buffer:
        yield list(zip(*buffer))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for tokens, _ in _batch_by_token_count(map(_tokens, batches)):
        yield pa.record_batch(
            list(np.unique(np.concatenate(tokens), return_counts=True)), ["word", "n"]
        )


def _build_vocabulary(
    common_words: pd.DataFrame, suffix_masses: dict[int, int], shape: ModelShape
) -> Vocabulary:
    counts = common_words.sort_values(["n", "word"], ascending=False).set_index("word")[
        "n"
    ]
    counts = counts.reindex(
        counts.index.drop(_END_WORD, errors="ignore").insert(0, _END_WORD), fill_value=0
    )
    top_counts = counts.iloc[: shape.symbols - SUFFIX_BUCKETS]
    masses = np.zeros(shape.symbols)
    masses[: len(top_counts)] = top_counts + 1
    masses[-SUFFIX_BUCKETS:] = [
        1 + suffix_masses.get(suffix, 0) for suffix in range(SUFFIX_BUCKETS)
    ]
    masses[-SUFFIX_BUCKETS:] -= np.bincount(
        top_counts.index.to_numpy() % SUFFIX_BUCKETS,
        top_counts + (top_counts > 0),
        SUFFIX_BUCKETS,
    )
    return Vocabulary(counts.index, counts.to_numpy(), masses)


def _train_shard(
    vocabulary: Vocabulary,
    shape: ModelShape,
    start: np.ndarray,
    rate: float,
    steps: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    weights, tokens_seen = Weights(shape, start), 0
    optimizer = Adam(weights, rate)
    for (symbols,) in _batch_by_token_count(
        vocabulary.encode(_tokens(batch)[0])[1:] for batch in batches
    ):
        n_tokens = sum(map(len, symbols))
        n_lanes = min(_TRAINING_LANES, n_tokens // _SHORTEST_LANE + 1)
        lane_length = -(-n_tokens // n_lanes)
        tokens_seen = tokens_seen + n_tokens
        stream = np.concatenate(
            [
                np.uint16([END]),
                *symbols,
                np.full(n_lanes * lane_length - n_tokens, shape.symbols, np.uint16),
            ]
        )
        lanes = np.lib.stride_tricks.sliding_window_view(stream, lane_length + 1)[
            ::lane_length
        ]
        for forward_pass in iter_forward_passes(weights, lanes, steps):
            optimizer.step(forward_pass.gradient())
    if tokens_seen:
        parts = np.array_split(weights.flat, _WEIGHT_PARTS)
        yield pa.record_batch(
            {
                "part": range(len(parts)),
                "tokens": [float(tokens_seen)] * len(parts),
                "values": parts,
            }
        )


def fit_language_model(
    docs: DataFrame, shape: ModelShape = ModelShape(), steps: int = 24, seed: int = 0
) -> LanguageModel:
    """Count words and train the network on all of ``docs``, truncating backpropagation to ``steps`` tokens.

    Null texts are treated as empty, and rows are not deduplicated. For empty input, the model is uniform
    over the end token and each suffix bucket's unknown word. The counts depend only on the rows, while
    the weights also depend on partitioning.
    """
    if not SUFFIX_BUCKETS < shape.symbols < 1 << 16:
        raise ValueError(
            f"the network needs more than {SUFFIX_BUCKETS} symbols and fewer than 65,536"
        )
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(text_bytes().alias("text"))
    counts = materialize_to_storage(
        texts.mapInArrow(_count_words, "word long, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    suffix_stats = (
        counts.groupBy(pmod("word", SUFFIX_BUCKETS))
        .agg(F.sum("n"), count("*"))
        .collect()
    )
    n_tokens = sum(row[1] for row in suffix_stats)
    n_distinct = sum(row[2] for row in suffix_stats)
    is_common = (col("n") > n_tokens // MAX_COMMON_WORDS) | (col("word") == _END_WORD)
    suffix_masses = {
        suffix: token_count + distinct_count
        for suffix, token_count, distinct_count in suffix_stats
    }
    vocabulary = _build_vocabulary(
        counts.where(is_common).toArrow().to_pandas(), suffix_masses, shape
    )

    weights = initial_weights(
        shape, vocabulary.masses / vocabulary.masses.sum(), seed
    ).flat
    start_bucket = 0
    bucket = pmod(xxhash64(lit(seed), "text"), _SCHEDULE[-1][0])
    for end_bucket, rate in _SCHEDULE:
        train = partial(_train_shard, vocabulary, shape, weights, rate, steps)
        round_texts = texts.where(bucket.between(start_bucket, end_bucket - 1))
        shard_weights = round_texts.mapInArrow(
            train, "part long, tokens double, values array<float>"
        )
        means = dict(
            shard_weights.groupBy("part")
            .agg(Summarizer.mean(array_to_vector("values"), col("tokens")))
            .collect()
        )
        weights = (
            np.concatenate([means[k].toArray() for k in sorted(means)])
            if means
            else weights
        )
        start_bucket = end_bucket
    return LanguageModel(
        n_tokens, n_distinct, vocabulary, counts.where(~is_common), shape, weights
    )


def _sequence_scores(
    weights: Weights, symbols: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the log10 probability of each text's symbols. Each text stays in one lane to preserve its hidden state."""
    n_lanes = min(_SCORING_LANES, -(-len(symbols) // lengths.max()))
    lane_heap = [(0, lane) for lane in range(n_lanes)]
    positions = [(0, 0)] * len(lengths)
    for text_index in np.argsort(-lengths, kind="stable").tolist():
        positions[text_index] = start, lane = lane_heap[0]
        heapq.heapreplace(lane_heap, (start + lengths.item(text_index), lane))

    lanes = np.full((n_lanes, max(lane_heap)[0] + 1), weights.shape.symbols, np.uint16)
    lanes[:, 0] = END
    for (start, lane), sequence in zip(
        positions, np.split(symbols, np.cumsum(lengths))
    ):
        lanes[lane, start + 1 : start + 1 + len(sequence)] = sequence
    steps = _SCORING_WINDOW_TOKENS // n_lanes
    log_probs = np.concatenate(
        [
            forward_pass.log10_chances()
            for forward_pass in iter_forward_passes(weights, lanes, steps)
        ]
    )
    return np.array(
        [
            log_probs[start : start + length, lane].sum()
            for (start, lane), length in zip(positions, lengths.tolist())
        ]
    )


def _encode_batch(
    vocabulary: Vocabulary, batch: pa.RecordBatch
) -> tuple[np.ndarray, pa.RecordBatch]:
    """Return a batch's symbols, plus each text's partial sums and the rare words that still need a count lookup."""
    tokens, lengths = _tokens(batch)
    (indices, symbols), offsets = vocabulary.encode(tokens), np.append(
        0, np.cumsum(lengths)
    )
    counts = np.append(vocabulary.counts, 0)[indices]
    rare_positions = np.flatnonzero(indices < 0)
    per_token = {
        "known": (counts > 0).astype(np.int64),
        "log_counts": np.log10(counts + 1),
        "log_masses": np.log10(np.maximum(vocabulary.masses, 1))[symbols],
    }
    sums = {
        name: np.add.reduceat(values, offsets[:-1])
        for name, values in per_token.items()
    }
    rare_words = pa.ListArray.from_arrays(
        np.searchsorted(rare_positions, offsets), tokens[rare_positions]
    )
    return symbols, pa.record_batch(
        {
            "_id": batch["_id"],
            "_hash": batch["_hash"],
            "size": lengths,
            **sums,
            "rare": rare_words,
        }
    )


def _score_shard(
    vocabulary: Vocabulary,
    shape: ModelShape,
    flat: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for symbols, summaries in _batch_by_token_count(
        _encode_batch(vocabulary, batch) for batch in batches
    ):
        table = pa.Table.from_batches(summaries)
        scores = _sequence_scores(
            Weights(shape, flat), np.concatenate(symbols), table["size"].to_numpy()
        )
        yield from table.append_column("log_symbols", pa.array(scores)).to_batches()


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``score``, the model's log10 probability of the whole ``text``, along with comparison metrics.

    The metrics are ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, and ``base_score``,
    the log10 probability under an add-one smoothed unigram baseline.

    All input rows and columns are preserved, except that existing columns with these names are overwritten.
    A null or empty text is scored as just the end token, and the hidden state carries through the whole text
    regardless of length. Ids may be null, duplicate rows get the same score, and empty input gives empty output.
    """
    limit_arrow_batch_size(docs.sparkSession)
    key = row_key()
    scored = docs.select(*alias_columns(**key, text=text_bytes())).mapInArrow(
        partial(_score_shard, model.vocabulary, model.shape, model.weights),
        "_id long, _hash long, size long, known long, log_counts double, log_masses double, rare array<long>, "
        "log_symbols double",
    )
    scored = materialize_to_storage(scored.dropDuplicates(list(key)))
    rare_by_doc = (
        scored.select(*key, explode("rare").alias("word"))
        .join(model.rare_words, "word")
        .groupBy(*key)
    )
    rare_sums = rare_by_doc.agg(
        *alias_columns(
            rare_known=count("*"), rare_log_counts=F.sum(log10(col("n") + 1))
        )
    )

    def build_score_columns(row: Column) -> dict[str, Column]:
        log_counts = row["log_counts"] + coalesce(row["rare_log_counts"], lit(0.0))
        return {
            "n_tokens": row["size"],
            "n_known": row["known"] + coalesce(row["rare_known"], lit(0)),
            "train_tokens": lit(model.n_tokens).cast("long"),
            "base_score": log_counts
            - row["size"] * log10(lit(model.n_tokens + model.n_distinct + 1)),
            "score": row["log_symbols"] + log_counts - row["log_masses"],
        }

    return join_derived_columns(
        docs,
        scored.drop("rare").join(rare_sums, list(key), "left"),
        key,
        build_score_columns,
    )
