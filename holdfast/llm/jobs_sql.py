"""Brute-force DuckDB reference queries for the corpus jobs. They assume unique ids and omit model-derived columns."""

import string

_WORDS = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_PLAIN_WORDS = _WORDS.format("text")
_LOWER_WORDS = _WORDS.format(
    f"translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
)

REPEATED_PASSAGES_SQL = f"""
WITH texts AS (SELECT doc_id, encode(coalesce(text, '')) AS bytes, octet_length(bytes) AS n_bytes FROM documents),
windows AS (
    SELECT doc_id, place, md5_number(bytes[place + 1 : place + 400]) AS digest
    FROM (SELECT doc_id, bytes, unnest(range(n_bytes - 399)) AS place FROM texts)),
repeated AS (SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY digest) > 1),
opened AS (
    SELECT *, coalesce(place - lag(place) OVER (PARTITION BY doc_id ORDER BY place) > 400, true) AS opens
    FROM repeated),
spans AS (
    SELECT doc_id, min(place) AS first, max(place) + 400 AS last
    FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY doc_id ORDER BY place) AS span FROM opened)
    GROUP BY doc_id, span),
listed AS (
    SELECT doc_id, sum(last - first) AS n_removed, count(*) AS n_spans,
        list(first ORDER BY first) AS firsts, list(last ORDER BY last) AS lasts
    FROM spans GROUP BY doc_id),
worded AS (SELECT doc_id, {_PLAIN_WORDS} AS words FROM documents),
word_windows AS (
    SELECT doc_id, place, md5_number(array_to_string(words[place + 1 : place + 51], ' ')) AS digest
    FROM (SELECT doc_id, words, unnest(range(len(words) - 50)) AS place FROM worded)),
passages AS (SELECT doc_id, place FROM word_windows QUALIFY count(*) OVER (PARTITION BY digest) > 1),
counted AS (
    SELECT doc_id, sum(least(step, 51)) AS n_passage_words
    FROM (SELECT doc_id, coalesce(place - lag(place) OVER (PARTITION BY doc_id ORDER BY place), 51) AS step
        FROM passages)
    GROUP BY doc_id)
SELECT doc_id, n_bytes, coalesce(n_removed, 0)::BIGINT AS n_removed, coalesce(n_spans, 0) AS n_spans,
    sha256(unhex(array_to_string(
        [hex(bytes[gap[1] + 1 : gap[2]]) FOR gap IN list_zip(list_prepend(0, lasts), list_append(firsts, n_bytes))], ''
    ))) AS kept_sha256,
    coalesce(n_passage_words, 0)::BIGINT AS n_passage_words
FROM texts LEFT JOIN listed USING (doc_id) LEFT JOIN counted USING (doc_id)
"""

NEAR_DUPLICATE_DOCUMENTS_SQL = f"""
WITH RECURSIVE texts AS (SELECT doc_id, {_LOWER_WORDS} AS words FROM documents),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest([concat_ws(' ', words[i], words[i + 1], words[i + 2], words[i + 3], words[i + 4])
        FOR i IN generate_series(1, greatest(len(words) - 4, 1))]) AS shingle
    FROM texts WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT one, other FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * n >= 85 * (a.n_shingles + b.n_shingles - n)),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reach JOIN links ON reached = one)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles
"""

NEAR_DUPLICATE_EMBEDDINGS_SQL = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0),
links AS MATERIALIZED (
    SELECT a.vec_id AS one, b.vec_id AS other
    FROM usable a JOIN usable b ON a.label = b.label AND len(a.v) = len(b.v) AND a.vec_id <> b.vec_id
    WHERE list_cosine_similarity(a.v, b.v) >= 0.93),
reach(vec_id, reached) AS (
    SELECT vec_id, vec_id FROM embeddings UNION SELECT vec_id, other FROM reach JOIN links ON reached = one)
SELECT vec_id, (SELECT count(*) FROM links WHERE one = vec_id) AS n_links, min(reached) AS component_id,
    vec_id = min(reached) AS kept
FROM reach GROUP BY vec_id
"""

QUALITY_COUNTS_SQL = rf"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS whole, {_PLAIN_WORDS} AS words,
        [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS place,
        unnest([concat_ws(' ', words[i], words[i + 1], words[i + 2]) FOR i IN range(1, len(words) - 1)]) AS three
    FROM texts),
repeated AS (SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1),
covered AS (SELECT doc_id, count(DISTINCT place + shift) AS n FROM repeated, range(3) shifts(shift) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(list_sum([length(word) FOR word IN words]), 0)::BIGINT AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""
