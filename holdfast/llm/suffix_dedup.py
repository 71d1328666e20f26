"""Exact substring deduplication with a distributed suffix array (based on Lee et al., 2022).

1. Suffixes are grouped into runs that share a minimizer, or ``lead`` (see :mod:`holdfast.llm.suffix_sort`).
   Runs whose minimizer occurs only once are filtered out, so unique text is never sorted.
2. Sampled splitters range-partition the remaining runs by minimizer. Runs on a bucket boundary are
   compared directly with its splitter.
3. Each bucket is sorted with multikey quicksort, and adjacent runs are compared byte by byte. Only runs
   with the same minimizer can share a window, so a task processes its bucket a few sections
   (hash partitions of the minimizers) at a time.

Hashes are only used to select candidates for sorting. Every reported byte range is compared in full.
Word-level detection uses the same sort, after replacing each word with a fixed-width hash code.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    lit,
    pmod,
    rand,
    sort_array,
    struct,
    transform,
    when,
)

from holdfast.functions.aggregates import alias_columns
from holdfast.llm.corpus import (
    join_derived_columns,
    limit_arrow_batch_size,
    row_key,
    unused_column_name,
    materialize_to_storage,
    text_bytes,
    with_derived,
)
from holdfast.llm.suffix_sort import (
    SAMPLES_PER_BUCKET,
    Run,
    Span,
    Splitters,
    find_runs,
    minimizer_length,
    find_bucket_repeats,
)
from holdfast.llm.words import hash_words
from holdfast.runtime import register_module_by_value, get_shuffle_partitions

register_module_by_value(__name__)

MIN_BYTES = 400
MIN_WORDS = 51
# Target bytes of text per bucket. The target bucket count is at least the number of shuffle partitions.
BYTES_PER_BUCKET = 32 << 20
# Cap on the size-based bucket count, which bounds the sample size and the number of splitters.
MAX_SIZED_BUCKETS = 1 << 15
# Approximate bytes of runs a task buffers at a time, regardless of bucket size. Does not affect results.
BYTES_PER_SORT = 32 << 20

_SECTIONS = 1 << 16
_CODE_BYTES = 5
_SPANS = "array<struct<start:int,end:int>>"
_SPAN_COLUMNS = "_id long, _hash long, start long, end long"
_DEALT_COLUMNS = f"{_SPAN_COLUMNS}, text binary, lead long, to long, section long"


def _iter_documents(batch: pa.RecordBatch) -> Iterator[tuple[tuple[int, int], bytes]]:
    return zip(
        zip(batch["_id"].to_pylist(), batch["_hash"].to_pylist()),
        batch["text"].to_pylist(),
    )


def _to_record_batch(rows: list[tuple], **types: pa.DataType) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(types)
    return pa.record_batch(
        [pa.array(column, dtype) for column, dtype in zip(columns, types.values())],
        list(types),
    )


def _slice_runs(
    row: tuple[int, int], text: bytes, runs: Iterable[list[int]], length: int
) -> Iterator[Run]:
    minimizer_len = minimizer_length(length)
    return (
        Run(row, start, text[start:end], pos - start, pos - start + minimizer_len)
        for start, end, pos, _ in runs
    )


def _sample_runs(
    length: int, per_byte: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    int64 = pa.int64()
    for batch in batches:
        sample = []
        for row, text in _iter_documents(batch):
            runs = np.concatenate(list(find_runs(text, length)))
            sample_size = min(len(runs), max(1, round(len(text) * per_byte)))
            sampled_runs = np.random.default_rng(abs(row[1])).choice(
                runs, sample_size, replace=False
            )
            sample += [
                (*row, *run[1:])
                for run in _slice_runs(row, text, sampled_runs.tolist(), length)
            ]
        yield _to_record_batch(
            sample,
            _id=int64,
            _hash=int64,
            offset=int64,
            text=pa.binary(),
            start=int64,
            end=int64,
        )


def _sample_splitters(texts: DataFrame, length: int) -> Splitters:
    """Build splitters by sampling a fixed number of runs per bucket, weighting documents by size."""
    size = F.length("text")
    texts = texts.filter(size >= length)
    total_bytes = texts.agg(F.sum(size)).first()[0] or 1
    n_buckets = max(
        get_shuffle_partitions(texts.sparkSession),
        min(math.ceil(total_bytes / BYTES_PER_BUCKET), MAX_SIZED_BUCKETS),
    )
    per_byte = n_buckets * SAMPLES_PER_BUCKET / total_bytes
    sample = texts.filter(rand(0) < size * per_byte).mapInArrow(
        partial(_sample_runs, length, per_byte),
        "_id long, _hash long, offset long, text binary, start long, end long",
    )
    runs = [
        Run(row[:2], row.offset, bytes(row.text), row.start, row.end)
        for row in sample.collect()
    ]
    return Splitters(runs, length)


def _count_minimizers(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the distinct minimizer hashes of each batch, each with its count and a representative run."""
    for batch in batches:
        texts = batch["text"].to_pylist()
        hashes = [
            np.concatenate([runs[:, 3] for runs in find_runs(text, length)])
            for text in texts
        ]
        n_runs = np.array([len(doc_hashes) for doc_hashes in hashes])
        ends = np.cumsum(n_runs)
        distinct, first_idx, counts = np.unique(
            np.concatenate(hashes), return_index=True, return_counts=True
        )
        doc_idx = np.searchsorted(ends, first_idx, side="right")
        keys = {name: batch[name].take(doc_idx) for name in ("_id", "_hash")}
        run_idx = first_idx - (ends - n_runs)[doc_idx]
        yield pa.record_batch(
            {
                "lead": distinct,
                "copies": counts,
                **keys,
                "run": run_idx,
                "runs": n_runs[doc_idx],
            }
        )


def _find_unique_runs(texts: DataFrame, length: int) -> DataFrame:
    """Return, per document, the indices of runs with a globally unique minimizer and whether all its runs have one."""
    counts = texts.filter(F.length("text") >= length).mapInArrow(
        partial(_count_minimizers, length),
        "lead long, copies long, _id long, _hash long, run long, runs long",
    )
    run_aggs = [F.max(name).alias(name) for name in ("_id", "_hash", "run", "runs")]
    unique_runs = (
        counts.groupBy("lead")
        .agg(F.sum("copies").alias("copies"), *run_aggs)
        .filter("copies = 1")
    )
    return unique_runs.groupBy("_id", "_hash").agg(
        *alias_columns(lone=collect_list("run"), all_lone=count("*") == F.max("runs"))
    )


def _merge_spans(spans: list[Span]) -> list[Span]:
    merged: list[Span] = []
    for span in sorted(spans):
        if merged and merged[-1].row == span.row and span.start <= merged[-1].end:
            merged[-1] = Span(span.row, merged[-1].start, max(span.end, merged[-1].end))
        else:
            merged.append(span)
    return merged


def _document_parts(
    row: tuple[int, int], text: bytes, lone: set[int], splitters: Splitters
) -> Iterator[Run | Span]:
    """Yield a document's runs that need sorting, and the duplicate spans that can be found without sorting."""
    n_seen = 0
    for runs in find_runs(text, splitters.length):
        candidates = [
            run
            for run_idx, run in enumerate(runs.tolist(), n_seen)
            if run_idx not in lone
        ]
        n_seen += len(runs)
        spans, first_offsets = set(), {}
        for run in _slice_runs(row, text, candidates, splitters.length):
            # Periodic text produces a run per period. Only one copy of each distinct run needs to be shuffled.
            first_offset = first_offsets.setdefault(run.text, run.offset)
            if first_offset != run.offset:
                spans.update(
                    Span(row, offset, offset + len(run.text))
                    for offset in (first_offset, run.offset)
                )
                continue
            for part in splitters.compare_at_boundaries(run):
                if isinstance(part, Span):
                    spans.add(part)
                else:
                    yield part
        yield from _merge_spans(spans)


def _partition_runs(
    splitters: Splitters, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assign each run a bucket and section. Known duplicate spans are passed through with null text."""
    int64, run_counts = pa.int64(), Counter()
    span_types = dict.fromkeys(("_id", "_hash", "start", "end"), int64)
    for batch in batches:
        rows, spans = [], set()
        for (row, text), unique_runs in zip(
            _iter_documents(batch), batch["lone"].to_pylist()
        ):
            for part in _document_parts(row, text, set(unique_runs or ()), splitters):
                if isinstance(part, Span):
                    spans.add(part)
                    continue
                # A splitter's own run appears once per copy of its row. Two copies are enough to detect a duplicate.
                if part.lead() in splitters.by_lead:
                    run_counts[part] += 1
                    if run_counts[part] > 2:
                        continue
                partition_key = (
                    splitters.bucket(part),
                    zlib.crc32(part.lead()) % _SECTIONS,
                )
                rows.append(
                    (
                        *row,
                        part.offset,
                        None,
                        part.text,
                        part.lead_start,
                        *partition_key,
                    )
                )
        for row, start, end in _merge_spans(spans):
            rows.append(
                (*row, start, end, None, None, row[1], (row[1] >> 32) % _SECTIONS)
            )
        yield _to_record_batch(
            rows, **span_types, text=pa.binary(), lead=int64, to=int64, section=int64
        )


def _batch_by_section(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.Table]:
    """Buffer rows sorted by ``section`` into tables, flushing at the next section boundary after ``size`` bytes."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        if buffered_bytes >= size:
            split_idx = int(
                np.searchsorted(
                    batch["section"], buffer[-1]["section"][-1].as_py(), side="right"
                )
            )
            if split_idx < len(batch):
                yield pa.Table.from_batches([*buffer, batch[:split_idx]])
                buffer = []
                buffered_bytes = 0
                batch = batch[split_idx:]
        buffer.append(batch)
        buffered_bytes += batch.nbytes
    if buffer:
        yield pa.Table.from_batches(buffer)


def _sort_bucket(
    length: int, size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for table in _batch_by_section(batches, size):
        yield from table.filter(table["text"].is_null()).select(
            ["_id", "_hash", "start", "end"]
        ).to_batches()
        runs = table.filter(table["text"].is_valid())
        if not len(runs):
            continue
        ids, hashes, offsets, minimizer_starts = (
            runs[name].to_numpy() for name in ("_id", "_hash", "start", "lead")
        )
        start, end = find_bucket_repeats(
            runs["text"].to_pylist(), minimizer_starts, length
        )
        spans = pa.record_batch(
            {
                "_id": ids,
                "_hash": hashes,
                "start": offsets + start,
                "end": offsets + end,
            }
        )
        yield spans.filter(end > start)


def _maximal_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans and collect them into a sorted array per document."""
    preceding = (
        Window.partitionBy("_id", "_hash")
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    new_start = when(
        col("start") > coalesce(F.max("end").over(preceding), lit(-1)), col("start")
    )
    group_start = F.max("opens").over(
        preceding.rowsBetween(Window.unboundedPreceding, 0)
    )
    by_span = (
        spans.withColumn("opens", new_start)
        .withColumn("start", group_start)
        .groupBy("_id", "_hash", "start")
    )
    span = struct("start", "end")
    by_doc = by_span.agg(F.max("end").alias("end")).groupBy("_id", "_hash")
    return by_doc.agg(sort_array(collect_list(span)).cast(_SPANS).alias("spans"))


def find_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, output: str = "repeats"
) -> DataFrame:
    """Add an ``output`` column with the maximal byte ranges of ``text`` covered by duplicate substrings.

    Duplicates must be at least ``min_bytes`` long. Ranges are ``start`` and ``end`` offsets into the
    UTF-8 bytes, in ascending order. Every occurrence is reported, within or across documents, including
    overlapping ones. A match never spans a document boundary.

    All rows and columns are preserved, except that an existing ``output`` column is overwritten. Null,
    empty and short texts have no ranges, and long texts are never truncated. Ids may be null or non-unique,
    and duplicate rows count as separate occurrences. Empty input returns an empty DataFrame.
    """
    if not 8 <= min_bytes <= 1 << 16:
        raise ValueError("min_bytes must lie between 8 and 65,536")
    limit_arrow_batch_size(docs.sparkSession)
    join_key = row_key()
    input_cols = alias_columns(**join_key, text=text_bytes())
    texts = docs.select(*input_cols)
    splitters = _sample_splitters(texts, min_bytes)
    n_buckets = len(splitters.leads) + 1

    flagged = join_derived_columns(
        docs.select("doc_id", "text"),
        _find_unique_runs(texts, min_bytes),
        join_key,
        lambda derived: {"own": derived},
    )
    candidates = flagged.filter(~col("own.all_lone").eqNullSafe(True)).select(
        *input_cols, "own.lone"
    )
    runs = candidates.mapInArrow(partial(_partition_runs, splitters), _DEALT_COLUMNS)
    partitioned = runs.repartitionById(
        n_buckets, pmod("to", lit(n_buckets)).cast("int")
    ).sortWithinPartitions("section")
    spans = _maximal_spans(
        partitioned.mapInArrow(
            partial(_sort_bucket, min_bytes, BYTES_PER_SORT), _SPAN_COLUMNS
        )
    )
    return join_derived_columns(
        docs,
        spans,
        join_key,
        lambda derived: {output: coalesce(derived["spans"], array().cast(_SPANS))},
    )


def _word_codes(texts: pa.Array) -> pa.Array:
    """Encode each text as the concatenation of its word hashes, each truncated to ``_CODE_BYTES``."""
    hashes = (
        words.astype(">u8").view(np.uint8).reshape(-1, 8)
        for words in hash_words(texts.to_pylist())
    )
    return pa.array([words[:, :_CODE_BYTES].tobytes() for words in hashes], pa.binary())


def _to_word_span(span: Column) -> Column:
    """Convert a byte range of codes to a word range, dropping partial codes that match by chance at either end."""
    return struct(
        *alias_columns(
            start=ceil(span["start"] / _CODE_BYTES),
            end=floor(span["end"] / _CODE_BYTES),
        )
    )


def find_repeated_words(
    docs: DataFrame, min_words: int = MIN_WORDS, output: str = "repeats"
) -> DataFrame:
    """Add an ``output`` column with the maximal word ranges of ``text`` covered by duplicate word sequences.

    Sequences of at least ``min_words`` words match regardless of word length or the whitespace between words.
    Words are compared as 40-bit hashes: there are no false negatives, and two distinct words collide with
    a probability of about 1 in 10^12. Rows, columns and occurrences are handled as in :func:`find_repeats`.
    """
    if not 2 <= min_words <= 10_000:
        raise ValueError("min_words must lie between 2 and 10,000")
    limit_arrow_batch_size(docs.sparkSession)
    join_key = row_key()
    encoded = materialize_to_storage(
        docs.select(
            "doc_id",
            *alias_columns(
                **join_key, text=arrow_udf(_word_codes, "binary")(text_bytes())
            ),
        )
    )
    repeats = find_repeats(
        encoded.withColumn("text", col("text").cast("string")), min_words * _CODE_BYTES
    )
    spans = repeats.select(
        *join_key, transform("repeats", _to_word_span).cast(_SPANS).alias("spans")
    ).distinct()
    return join_derived_columns(
        docs, spans, join_key, lambda derived: {output: derived["spans"]}
    )


def without_spans(spans: Column, whole_characters: bool = False) -> Column:
    """Return the bytes of ``text`` outside ``spans``. With ``whole_characters``, also drop partial UTF-8 characters."""

    @arrow_udf("binary")
    def remove_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        cleaned = []
        for text, span_starts, span_ends in zip(
            texts.to_pylist(), starts.to_pylist(), ends.to_pylist()
        ):
            parts = (
                [
                    text[start:end]
                    for start, end in zip([0, *span_ends], [*span_starts, None])
                ]
                if text
                else []
            )
            cleaned.append(
                b"".join(
                    part.decode(errors="ignore").encode() if whole_characters else part
                    for part in parts
                )
            )
        return pa.array(cleaned, pa.binary())

    # Texts without spans stay in the JVM, to avoid serializing them to Python.
    has_spans = F.size(spans) > 0
    return when(
        has_spans,
        remove_spans(when(has_spans, text_bytes()), spans["start"], spans["end"]),
    ).otherwise(text_bytes())


def remove_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove the spans found by :func:`find_repeats` from ``text``, and drop rows left empty or whitespace-only.

    Rows without duplicate spans, including those with null or empty text, are unchanged.
    """
    spans_col = unused_column_name(docs, "_repeats")
    has_spans = F.size(spans_col) > 0
    text = when(
        has_spans, without_spans(col(spans_col), whole_characters=True).cast("string")
    ).otherwise(col("text"))
    deduplicated = with_derived(
        find_repeats(docs, min_bytes, spans_col),
        text,
        lambda cleaned: {"text": cleaned},
    )
    return deduplicated.filter(~has_spans | col("text").rlike(r"\S")).drop(spans_col)
