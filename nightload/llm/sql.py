"""DuckDB reference queries for the corpus reports expressible in SQL. They favour clear correctness over speed."""

from string import ascii_lowercase, ascii_uppercase


def _words(text_expr: str) -> str:
    return rf"regexp_extract_all(coalesce({text_expr}, ''), '[^\x20\x09-\x0D]+')"


def _count_matches_sql(pattern: str) -> str:
    return f"len(regexp_extract_all(text, '{pattern}'))"


_LINES = f"""(
    FROM (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
        FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents))
    SELECT *, len({_words("line")}) > 0 AS has_word)"""


def _word_windows_sql(window_size: int, text_expr: str = "text") -> str:
    """Build a subquery of each word and the n-gram starting at it. ``is_whole`` is false for truncated n-grams."""
    return f"""(
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM (SELECT doc_id, {_words(text_expr)} AS words FROM documents))
    SELECT *, string_agg(word, ' ') OVER ahead AS run, count(*) OVER ahead = {window_size} AS is_whole
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {window_size - 1} FOLLOWING))"""


SUBSTRING_DEDUP = f"""
WITH windows AS {_word_windows_sql(20)},
repeats AS (FROM windows WHERE is_whole QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1),
removed AS (SELECT DISTINCT doc_id, unnest(range(place, place + 20)) AS place, true AS is_removed FROM repeats)
SELECT doc_id, count(word) AS n_words, count(is_removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (is_removed IS NULL), '')) AS kept_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN windows USING (doc_id) LEFT JOIN removed USING (doc_id, place)
GROUP BY doc_id"""

NGRAM_JACCARD_JOIN = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, run FROM {_word_windows_sql(3, f"translate(text, '{ascii_uppercase}', '{ascii_lowercase}')")}
    WHERE is_whole OR place = 1),
sizes AS (SELECT doc_id, count(run) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
links AS (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
        FROM shingles a JOIN shingles b ON a.run = b.run AND a.doc_id <> b.doc_id GROUP BY ALL)
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 90 * (a.size + b.size - common)),
reached AS (
    SELECT doc_id, doc_id AS found FROM documents UNION SELECT doc_id, other FROM reached JOIN links ON one = found)
SELECT doc_id, size AS n_shingles, (SELECT min(found) FROM reached r WHERE r.doc_id = s.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE one = s.doc_id) AS n_links
FROM sizes s"""

LINE_DEDUP = rf"""
WITH lines AS {_LINES},
removed AS (
    SELECT doc_id, number, true AS is_removed FROM lines WHERE has_word
    QUALIFY row_number() OVER (
        PARTITION BY regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') ORDER BY doc_id, number) > 1)
SELECT doc_id, count(is_removed) AS n_removed, CASE WHEN count(line) > 0
    THEN coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (is_removed IS NULL), '') END AS text
FROM (SELECT doc_id FROM documents) LEFT JOIN lines USING (doc_id) LEFT JOIN removed USING (doc_id, number)
GROUP BY doc_id"""

QUALITY_RULES = f"""
WITH repeats AS (FROM {_word_windows_sql(3)} WHERE is_whole QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
covered AS (SELECT DISTINCT doc_id, unnest(range(place, place + 3)) FROM repeats),
lines AS (FROM {_LINES} WHERE has_word),
counts AS (
    SELECT doc_id, len({_words("text")}) AS n_words,
        coalesce(length(array_to_string({_words("text")}, '')), 0) AS word_chars, {_count_matches_sql("[#*$%&|<>]")} AS n_symbols,
        (SELECT count(*) - count(DISTINCT line) FROM lines l WHERE l.doc_id = d.doc_id) AS n_dup_lines,
        (SELECT count(*) FROM covered c WHERE c.doc_id = d.doc_id) AS n_repeat_words,
        (SELECT count(*) FROM lines l WHERE l.doc_id = d.doc_id) AS n_lines, text
    FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents) d)
SELECT * EXCLUDE (n_lines, text), n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed AND 10 * n_symbols <= n_words AND word_chars BETWEEN 2 * n_words AND 15 * n_words
    AND 2 * n_dup_lines <= n_lines AND 3 * {_count_matches_sql(r"\p{Lu}")} <= length(text)
    AND 2 * {_count_matches_sql(r"[^\p{L}\p{M}\x20\x09-\x0D]")} <= length(text) AS kept
FROM counts"""
