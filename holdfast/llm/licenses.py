"""Detect license notices: retrieve candidate templates with MinHash LSH, then verify them by exact containment.

Texts are split into overlapping windows of word shingles, and templates into passages short enough to
always fit within some window. Matching runs entirely in SQL against a broadcast index; only matches are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_min,
    arrays_overlap,
    broadcast,
    col,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    transform,
    xxhash64,
)

from holdfast.functions.aggregates import alias_columns
from holdfast.llm.corpus import literal_table, row_key, with_derived
from holdfast.llm.license_templates import TEMPLATES, Template

SHINGLE_WORDS = 3
WINDOW, STRIDE = 8, 4
PASSAGE_SHINGLES = WINDOW - STRIDE + 1
NUM_MINHASHES = 192
MAX_FALSE_NEGATIVE_RATE = 1e-6
# Limit on total template size, because the templates are broadcast.
MAX_TEMPLATE_CHARS = 500_000


def rows_per_band(n_shingles: int, percent: int) -> int:
    """Return the largest LSH band width that meets ``MAX_FALSE_NEGATIVE_RATE`` for a template of this size.

    If a text contains ``percent`` of the template's shingles in position, some passage has at most its
    share of the missing ones. This gives a lower bound on its Jaccard similarity with the enclosing window.
    """
    passage_size = min(n_shingles, PASSAGE_SHINGLES)
    min_overlap = max(
        1,
        passage_size
        - (100 - percent) * n_shingles // 100 // (n_shingles // passage_size),
    )
    similarity = min_overlap / (WINDOW + passage_size - min_overlap)
    return max(
        r
        for r in range(1, NUM_MINHASHES + 1)
        if (1 - similarity**r) ** (NUM_MINHASHES // r) <= MAX_FALSE_NEGATIVE_RATE
    )


def _with_shingles(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with word shingle hashes, ignoring case and punctuation. Drop texts shorter than one shingle."""
    tokens = regexp_extract_all(lower("text"), lit(r"[\p{L}\p{N}]+"), 0)
    words = col("words")
    tokenized = with_derived(texts, tokens, lambda value: {"words": value}).filter(
        F.size(words) >= SHINGLE_WORDS
    )
    starts = sequence(lit(0), F.size(words) - SHINGLE_WORDS)
    shingles = transform(
        starts,
        lambda start: xxhash64(*[words[start + k] for k in range(SHINGLE_WORDS)]),
    )
    return with_derived(tokenized, shingles, lambda value: {"shingles": value}).drop(
        "text", "words"
    )


def _explode_bands(df: DataFrame, widths: Column) -> DataFrame:
    """Explode the MinHash signature of ``stretch`` into one row per LSH ``band``, for each band width in ``widths``."""

    def build_bands(signature: Column) -> dict[str, Column]:
        def hash_bands(width: Column) -> Column:
            starts = sequence(lit(1), NUM_MINHASHES - width + 1, width)
            return transform(
                starts,
                lambda start: xxhash64(width, start, F.slice(signature, start, width)),
            )

        return {"band": flatten(transform(widths, hash_bands))}

    def minhash(seed: Column) -> Column:
        return array_min(transform("stretch", lambda shingle: xxhash64(seed, shingle)))

    banded = with_derived(
        df, transform(sequence(lit(1), lit(NUM_MINHASHES)), minhash), build_bands
    )
    return banded.drop("stretch").withColumn("band", explode("band"))


def _literal_array(values: Iterable[int], element_type: str) -> Column:
    return expr(f"array({', '.join(map(str, sorted(set(values))))})").cast(
        f"array<{element_type}>"
    )


def _build_band_index(templates_df: DataFrame) -> DataFrame:
    """Index templates by the LSH bands of their passages. The last passage is right-aligned to keep it full length."""
    size = F.size("shingles")
    start = greatest(least(col("start"), size - PASSAGE_SHINGLES + 1), lit(1))
    passages = templates_df.withColumn(
        "start", explode(sequence(lit(1), size, lit(PASSAGE_SHINGLES)))
    )
    passages = passages.select(
        "template",
        "width",
        F.slice("shingles", start, PASSAGE_SHINGLES).alias("stretch"),
    )
    return (
        _explode_bands(passages, array("width")).select("band", "template").distinct()
    )


def _explode_windows(shingled: DataFrame, template_shingles: Column) -> DataFrame:
    """Return one row per window (``stretch``), with all the text's shingles found in ``template_shingles`` (``known``).

    Windows with no template shingle cannot share a MinHash value with a template, so they are dropped before hashing.
    """
    candidates = with_derived(
        shingled,
        array_intersect("shingles", template_shingles),
        lambda value: {"known": value},
    )
    starts = sequence(lit(1), F.size("shingles"), lit(STRIDE))
    windows = transform(starts, lambda start: F.slice("shingles", start, WINDOW))
    matching_window = explode(
        F.filter(windows, lambda window: arrays_overlap(window, "known"))
    )
    return (
        candidates.filter(F.size("known") > 0)
        .withColumn("stretch", matching_window)
        .drop("shingles")
    )


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, percent: int = 80
) -> DataFrame:
    """Return one row per document and detected license, with columns ``doc_id``, ``license`` and ``containment``.

    Containment is the fraction of a template's three-word shingles found in the text, and must reach
    ``percent`` percent. Only the best match in each family of similar notices is kept, including ties.

    Texts are scanned in full regardless of length. Null texts never match, nor do texts or templates
    under three words. Ids may be null, duplicate rows are reported once, other columns are ignored, and
    empty input gives empty output.
    """
    if (
        not 0 < percent <= 100
        or sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS
    ):
        raise ValueError(
            f"percent must lie in 1 to 100, and the templates within {MAX_TEMPLATE_CHARS:,} characters"
        )
    spark, key = docs.sparkSession, row_key()
    template_texts = literal_table(
        spark,
        enumerate(template.text for template in templates),
        "template int, text string",
    )
    shingles_by_template = dict(_with_shingles(template_texts).collect())
    widths = {
        template_id: rows_per_band(len(shingles), percent)
        for template_id, shingles in shingles_by_template.items()
    }
    templates_df = literal_table(
        spark,
        [
            (template_id, *templates[template_id][:2], shingles, widths[template_id])
            for template_id, shingles in shingles_by_template.items()
        ],
        "template int, license string, family string, shingles array<long>, width int",
    )

    shingled = _with_shingles(docs.select("doc_id", "text", *alias_columns(**key)))
    windows = _explode_windows(
        shingled, _literal_array(chain(*shingles_by_template.values()), "long")
    )
    bands = _explode_bands(windows, _literal_array(widths.values(), "int"))
    collisions = bands.join(broadcast(_build_band_index(templates_df)), "band")
    candidates = (
        collisions.drop("band").distinct().join(broadcast(templates_df), "template")
    )
    n_matched = F.size(array_intersect("shingles", "known"))
    n_total = F.size(array_distinct("shingles"))
    verified = candidates.filter(100 * n_matched >= percent * n_total).withColumn(
        "containment", n_matched / n_total
    )
    ranked = verified.withColumn(
        "best", F.max("containment").over(Window.partitionBy(*key, "family"))
    )
    return (
        ranked.filter("containment = best")
        .select("doc_id", *key, "license", "containment")
        .distinct()
        .drop(*key)
    )
