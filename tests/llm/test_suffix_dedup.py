"""Tests for repeated passage detection, compared with a brute-force sliding window count."""

from __future__ import annotations

from collections import Counter, defaultdict
from hashlib import sha256
from itertools import groupby
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm import jobs, jobs_sql, suffix_dedup
from holdfast.llm.corpus import releasing_shuffles
from holdfast.llm.suffix_dedup import find_repeated_words, find_repeats, remove_repeats
from holdfast.llm.suffix_sort import (
    Run,
    Span,
    Splitters,
    find_runs,
    minimizer_length,
    multikey_quicksort,
    find_bucket_repeats,
)
from tests.comparison import assert_same_rows, rows
from tests.llm.texts import (
    COLLIDING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    prose,
    replace_words,
    split_words,
)


def covered_bytes(texts: list[bytes], length: int) -> list[set[int]]:
    windows = [
        [text[start : start + length] for start in range(len(text) - length + 1)]
        for text in texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    starts = [
        [start for start, window in enumerate(doc_windows) if counts[window] > 1]
        for doc_windows in windows
    ]
    return [
        {pos for start in doc_starts for pos in range(start, start + length)}
        for doc_starts in starts
    ]


def expected_spans(docs: list[tuple], length: int) -> list[tuple]:
    def merge_into_spans(positions: set[int]) -> list[tuple[int, int]]:
        runs = (
            list(run)
            for _, run in groupby(
                enumerate(sorted(positions)), lambda pair: pair[1] - pair[0]
            )
        )
        return [(run[0][1], run[-1][1] + 1) for run in runs]

    covered = covered_bytes([(text or "").encode() for _, text in docs], length)
    return [
        (*doc, merge_into_spans(positions))
        for doc, positions in zip(docs, covered, strict=True)
    ]


def expected_word_spans(docs: list[tuple], length: int) -> list[tuple]:
    covered = covered_bytes([tuple(split_words(text)) for _, text in docs], length)
    bounds_by_doc = [
        sorted(positions ^ {pos + 1 for pos in positions}) for positions in covered
    ]
    return [
        (*doc, list(zip(bounds[::2], bounds[1::2])))
        for doc, bounds in zip(docs, bounds_by_doc, strict=True)
    ]


def find_all_runs(texts: list[bytes], length: int) -> list[Run]:
    return [
        Run(
            (doc_id, 0),
            start,
            text[start:end],
            lead_start - start,
            lead_start - start + minimizer_length(length),
        )
        for doc_id, text in enumerate(texts)
        for runs in find_runs(text, length)
        for start, end, lead_start, _ in runs.tolist()
    ]


def partition_runs(
    runs: list[Run], splitters: Splitters
) -> tuple[list[Span], list[list[Run]]]:
    spans, buckets = [], defaultdict(list)
    for part in (part for run in runs for part in splitters.compare_at_boundaries(run)):
        (spans if isinstance(part, Span) else buckets[splitters.bucket(part)]).append(
            part
        )
    return spans, list(buckets.values())


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([b"\x00", b"a", b"\xff", b"a" * 7]), max_size=6).map(
            b"".join
        ),
        min_size=1,
    )
)
def test_multikey_quicksort_matches_builtin_sort(strings):
    sizes = np.array(list(map(len, strings)))
    data = np.frombuffer(b"".join(strings) + bytes(8), np.uint8)
    order = multikey_quicksort(data, np.cumsum(sizes) - sizes, np.cumsum(sizes))
    assert [strings[index] for index in order] == sorted(strings)


@pytest.mark.parametrize("lead_by_lead", [False, True])
@settings(deadline=None, max_examples=150)
@given(
    st.integers(),
    st.sampled_from([8, 13, 24, 40, 70]),
    st.sampled_from([b"ab", b"abcdefgh"]),
    st.integers(1, 9),
)
def test_partitioning_preserves_repeated_windows_for_any_splitters(
    lead_by_lead, seed, length, alphabet, sample_stride
):
    rng = Random(seed)
    passages = [
        bytes(rng.choices(alphabet, k=rng.randint(1, length))) for _ in range(6)
    ]
    texts = [b"".join(rng.choices(passages, k=rng.randint(0, 12))) for _ in range(25)]
    runs = find_all_runs(texts, length)
    spans, buckets = partition_runs(runs, Splitters(runs[::sample_stride], length))
    if lead_by_lead:
        buckets = [
            list(group)
            for bucket in buckets
            for _, group in groupby(sorted(bucket, key=Run.lead), Run.lead)
        ]
    for bucket in buckets:
        repeats = find_bucket_repeats(
            [run.text for run in bucket],
            np.array([run.lead_start for run in bucket]),
            length,
        )
        spans += [
            Span(run.row, run.offset + start, run.offset + end)
            for run, start, end in zip(bucket, *repeats)
        ]

    covered = [set() for _ in texts]
    for (doc_id, _), start, end in spans:
        covered[doc_id].update(range(start, end))
    assert covered == covered_bytes(texts, length)


def test_passage_shared_by_all_documents_does_not_skew_buckets():
    texts = [
        f"{prose(n, 12)} {prose('hot', 40)} {prose(-n, 12)}".encode()
        for n in range(1, 3_000)
    ]
    runs = find_all_runs(texts, 100)
    _, buckets = partition_runs(runs, Splitters(Random(0).sample(runs, 64 * 16), 100))
    assert max(map(len, buckets)) < 2.5 * len(runs) / 64 < len(texts)
    assert sum(map(len, buckets)) < len(runs)


def test_large_bucket_is_batched_without_splitting_sections():
    sections = np.arange(10_000) // 70
    batches = list(
        suffix_dedup._batch_by_section(
            pa.table({"section": sections}).to_batches(50), size=4_000
        )
    )
    assert pa.concat_tables(batches)["section"].to_pylist() == sections.tolist()
    assert sum(len(batch["section"].unique()) for batch in batches) == len(
        set(sections)
    )
    assert max(batch.nbytes for batch in batches) <= 4_000 + 8 * (50 + 70)


@pytest.mark.parametrize("bytes_per_sort", [1, suffix_dedup.BYTES_PER_SORT])
@pytest.mark.parametrize("length", [50, 400])
def test_find_repeats_matches_brute_force(
    documents, as_at_scale, monkeypatch, length, bytes_per_sort
):
    monkeypatch.setattr(suffix_dedup, "BYTES_PER_SORT", bytes_per_sort)
    at_threshold = "A" + "é" * (length // 2 - 1) + "Z"
    too_short = prose(1, 200)[:20]
    shared = prose("hot", 90)
    texts = [f"{prose(n, 30)}{n}{at_threshold}{n}{too_short}{n}" for n in range(2)]
    texts += [f"{prose(n, n)} {shared} {prose(-n, 40)}" for n in range(10, 70)]
    texts += [replace_words(prose("near", 250), 7 * n) for n in range(30)]
    texts += [
        prose("itself", 90) * 2,
        "ab" * length,
        "-" * length,
        "=" * (length + 1),
        prose("alone", 300),
    ]
    docs = list(enumerate(texts))
    assert_same_rows(
        find_repeats(documents(*docs), length), expected_spans(docs, length)
    )


def test_find_repeats_handles_edge_case_rows_and_column_collisions(odd_docs):
    result_df = find_repeats(odd_docs.withColumn("repeats", odd_docs.text), 60)
    expected = [
        (*row, *["mine"] * len(COLLIDING_COLUMN_NAMES), spans)
        for *row, spans in expected_spans(EDGE_CASE_ROWS, 60)
    ]
    assert_same_rows(result_df, expected)


def test_find_repeats_handles_duplicate_row_dominating_splitters(documents):
    docs = [(None, prose("same", 100))] * 400 + [(1, prose("other", 100))]
    assert_same_rows(find_repeats(documents(*docs)), expected_spans(docs, 400))


@pytest.mark.parametrize("length", [2, 51])
def test_find_repeated_words_matches_brute_force(documents, as_at_scale, length):
    at_threshold = prose("enough", length)
    too_short = prose("short", length - 1)
    spaced = prose("spaced", 60)
    # Use enough distinct neighbouring words that some of their codes share a prefix or suffix.
    texts = [f"a{n} {at_threshold} b{n} {too_short} c{n}" for n in range(200)]
    texts += [replace_words(prose("near", 250), 7 * n) for n in range(30)]
    texts += [
        spaced,
        spaced.replace(" ", "\r\n\t"),
        spaced.upper(),
        "x " * length,
        "y " * (length + 1),
    ]
    docs = list(enumerate(texts))
    assert_same_rows(
        find_repeated_words(documents(*docs), length), expected_word_spans(docs, length)
    )


def test_find_repeated_words_handles_edge_case_rows_and_empty_input(
    odd_docs, documents
):
    result_df = find_repeated_words(odd_docs.withColumn("repeats", odd_docs.text))
    expected = [
        (*row, *["mine"] * len(COLLIDING_COLUMN_NAMES), spans)
        for *row, spans in expected_word_spans(EDGE_CASE_ROWS, 51)
    ]
    assert_same_rows(result_df, expected)
    assert rows(find_repeated_words(documents())) == []


def test_releasing_shuffles_restores_session_config(spark, configure):
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    with pytest.raises(OSError), releasing_shuffles(spark):
        assert spark.conf.get(conf_key) == "true"
        raise OSError("lost")
    assert spark.conf.get(conf_key, None) is None

    configure({conf_key: "false"})
    with releasing_shuffles(spark):
        assert spark.conf.get(conf_key) == "false"
    assert spark.conf.get(conf_key, None) == "false"


def test_remove_repeats_respects_utf8_boundaries_and_drops_emptied_rows(documents):
    # The characters adjacent to the passage differ between documents but share one of their two UTF-8 bytes.
    passage = prose("passage", 40)
    docs_df = documents(
        (1, f"aé{passage}èb"),
        (2, f"cɩ{passage}àd"),
        (3, f" {passage}\n"),
        (4, None),
        (5, " "),
    )
    assert_same_rows(
        remove_repeats(docs_df, 100), [(1, "ab"), (2, "cd"), (4, None), (5, " ")]
    )


def test_remove_repeats_handles_empty_input(documents):
    assert rows(remove_repeats(documents())) == []


def test_repeated_passages_job_matches_reference_sql(spark, small, sql_rows):
    assert_same_rows(
        jobs.repeated_passages(spark, small),
        sql_rows(small, jobs_sql.REPEATED_PASSAGES_SQL),
    )


def test_job_counts_passages_over_fifty_words_below_removal_threshold(
    spark, documents, tmp_path
):
    # Synthetic passages of two-digit words, so 51 words take only 152 bytes.
    over_fifty = " ".join(map(str, range(10, 61)))
    fifty = " ".join(map(str, range(99, 49, -1)))
    texts = [
        f"a {over_fifty} b",
        f"c {over_fifty} d",
        f"e {fifty} f",
        f"g {fifty} h",
        prose("alone", 300),
    ]
    documents(*enumerate(texts)).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (
            doc_id,
            len(text.encode()),
            0,
            0,
            sha256(text.encode()).hexdigest(),
            n_passage_words,
        )
        for doc_id, (text, n_passage_words) in enumerate(
            zip(texts, [51, 51, 0, 0, 0], strict=True)
        )
    ]
    assert sorted(rows(jobs.repeated_passages(spark, str(tmp_path)))) == expected
