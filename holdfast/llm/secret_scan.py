"""Secret detection and redaction: a broad regex finds candidates, and a random forest filters out false positives.

Everything runs in the JVM, as SQL expressions and an MLlib model.
"""

from __future__ import annotations

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    col,
    collect_list,
    concat_ws,
    inline,
    left,
    length,
    lit,
    regexp_extract_all,
    right,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from holdfast.functions.aggregates import alias_columns
from holdfast.llm.corpus import join_derived_columns, row_key, with_derived
from holdfast.llm.secret_features import CANDIDATE_PATTERN, CONTEXT_CHARS, features
from holdfast.runtime import materialize

MASK = "[SECRET]"
MAX_FINDINGS = 200_000


def _values() -> Column:
    return regexp_extract_all("text", lit(CANDIDATE_PATTERN), 0)


def _split_around_candidates() -> Column:
    """Split the text on candidates, giving one segment before each and one after the last."""
    return split("text", CANDIDATE_PATTERN)


def _extract_candidates(texts: DataFrame) -> DataFrame:
    """Return one row per ``candidate`` in ``text``, with its index (``number``), context and ``gap`` from the previous one."""

    def add_context(gaps: Column) -> dict[str, Column]:
        def build_candidate(value: Column, index: Column) -> Column:
            before = right(gaps[index], lit(CONTEXT_CHARS))
            after = left(gaps[index + 1], lit(CONTEXT_CHARS))
            position_columns = alias_columns(number=index, gap=length(gaps[index]))
            return struct(
                *position_columns,
                *alias_columns(candidate=value, before=before, after=after),
            )

        return {"found": transform("found", build_candidate)}

    matched = with_derived(texts, _values(), lambda values: {"found": values}).filter(
        size("found") > 0
    )
    return (
        with_derived(matched, _split_around_candidates(), add_context)
        .select("*", inline("found"))
        .drop("text", "found")
    )


def _with_features(candidates: DataFrame) -> DataFrame:
    feature_columns = features(*map(col, ("candidate", "before", "after", "path")))
    return candidates.withColumn(
        "features", array_to_vector(array(*feature_columns.values()))
    )


def fit_secret_forest(
    findings: DataFrame,
    max_findings: int = MAX_FINDINGS,
    n_trees: int = 48,
    seed: int = 0,
) -> RandomForestClassificationModel:
    """Train a random forest on reviewed findings: a ``value``, the ``text`` and ``path`` it was found in, and ``is_secret``.

    At most ``max_findings`` are sampled by hash. Unlabelled findings and values that the candidate
    pattern does not extract are ignored. Raises ``ValueError`` unless both classes remain.
    """
    labelled = findings.select(
        "path", "text", "value", col("is_secret").cast("double").alias("label")
    )
    candidates = _extract_candidates(labelled.dropna(subset="label")).filter(
        "candidate = value"
    )
    examples = candidates.orderBy(xxhash64(*candidates.columns)).limit(max_findings)
    examples = materialize(_with_features(examples).select("features", "label"))
    if examples.select("label").distinct().count() < 2:
        raise ValueError("the findings must include both secrets and false alarms")
    classifier = RandomForestClassifier(
        numTrees=n_trees, maxDepth=10, featureSubsetStrategy="onethird", seed=seed
    )
    return classifier.fit(examples)


def _path_column(path: str | None) -> Column:
    return (col(path) if path else lit(None)).cast("string")


def _score_candidates(
    docs: DataFrame, forest: RandomForestClassificationModel, path: str | None
) -> DataFrame:
    """Return every candidate with its ``end`` offset in the text and the ``probability`` that it is a secret."""
    key = row_key(_path_column(path))
    candidates = _extract_candidates(
        docs.select("doc_id", "text", *alias_columns(**key, path=_path_column(path)))
    ).distinct()
    cumulative_window = (
        Window.partitionBy(*key)
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = candidates.withColumn(
        "end", F.sum(col("gap") + length("candidate")).over(cumulative_window)
    )
    scored = forest.transform(_with_features(with_offsets))
    return with_derived(
        scored,
        vector_to_array("probability")[1],
        lambda probability: {"probability": probability},
    )


def scan_secrets(
    docs: DataFrame,
    forest: RandomForestClassificationModel,
    path: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Return one row per secret in ``text``: ``doc_id``, ``start`` and ``end`` character offsets, and ``probability``.

    The secret itself is reported only as its ``sha256``, which lets a key be traced across documents.
    ``path`` names the column holding each document's source path.

    Texts are never truncated; null and empty texts have no findings. Ids and paths may be null, duplicate
    rows are reported once, and other columns are ignored. Empty input returns an empty DataFrame.
    """
    start = col("end") - length("candidate")
    digest = sha2("candidate", 256)
    findings = _score_candidates(docs, forest, path).filter(
        col("probability") >= threshold
    )
    return findings.select(
        "doc_id", start.alias("start"), "end", "probability", digest.alias("sha256")
    )


def redact_secrets(
    docs: DataFrame,
    forest: RandomForestClassificationModel,
    path: str | None = None,
    threshold: float = 0.5,
    mask: str = MASK,
) -> DataFrame:
    """Replace the secrets found by :func:`scan_secrets` with ``mask``. All rows are returned, otherwise unchanged."""
    key = row_key(_path_column(path))
    prediction = struct("number", (col("probability") >= threshold).alias("is_secret"))
    ordered_predictions = sort_array(collect_list(prediction))["is_secret"].alias(
        "verdicts"
    )
    flagged_docs = (
        _score_candidates(docs, forest, path)
        .groupBy(*key)
        .agg(ordered_predictions)
        .filter(array_contains("verdicts", True))
    )

    def redact_text(scan_result: Column) -> dict[str, Column]:
        replacements = zip_with(
            _values(),
            scan_result["verdicts"],
            lambda value, is_secret: when(is_secret, mask).otherwise(value),
        )
        segments = zip_with(
            _split_around_candidates(),
            replacements,
            lambda gap, value: concat_ws("", gap, value),
        )
        return {
            "text": when(scan_result.isNull(), col("text")).otherwise(
                array_join(segments, "")
            )
        }

    return join_derived_columns(docs, flagged_docs, key, redact_text)
