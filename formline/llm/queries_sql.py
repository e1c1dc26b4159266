"""DuckDB SQL reference implementations for the parts of the corpus queries that have exact results."""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded
), windows AS (
    SELECT *, concat_ws(' ', word, lead(word, 1) OVER doc, lead(word, 2) OVER doc, lead(word, 3) OVER doc) AS shingle
    FROM placed WINDOW doc AS (PARTITION BY doc_id ORDER BY place)
), shingles AS (
    SELECT DISTINCT doc_id, shingle FROM windows WHERE place <= greatest(n_words - 4, 0)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), meetings AS (
    SELECT a.doc_id AS own, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT own, other FROM meetings JOIN sizes a ON a.doc_id = own JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.n_shingles + b.n_shingles - shared)
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reach JOIN links ON reached = own
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles
"""

TEXTS_WITHOUT_BOILERPLATE = r"""
WITH split AS (
    SELECT doc_id, source, string_split(text, chr(10)) AS lines FROM documents
), placed AS (
    SELECT doc_id, source, unnest(lines) AS line, unnest(range(len(lines))) AS place FROM split
), lines AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS trimmed FROM placed
), judged AS (
    SELECT *, trimmed <> '' AND count(DISTINCT source) OVER (PARTITION BY trimmed) >= 10 AS goes FROM lines
), cleaned AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), '') AS text,
           count(*) AS n_lines, count(*) FILTER (goes) AS n_removed_lines
    FROM judged GROUP BY doc_id
)
SELECT doc_id, cleaned.text, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed_lines, 0) AS n_removed_lines
FROM documents LEFT JOIN cleaned USING (doc_id)
"""
