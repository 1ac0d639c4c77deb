"""DuckDB reference queries that tests use to verify the corpus operators expressible in SQL."""

DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE
words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(greatest(len(words) - 4, 1)), lambda i: array_to_string(words[i + 1:i + 5], ' ')
    )) AS shingle
    FROM words WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
shared AS (
    SELECT a.doc_id, b.doc_id AS other_id, count(*) AS common
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
    GROUP BY ALL
),
links AS (
    SELECT s.doc_id, s.other_id
    FROM shared s JOIN sizes a ON a.doc_id = s.doc_id JOIN sizes b ON b.doc_id = s.other_id
    WHERE 100 * common >= 75 * (a.size + b.size - common)
),
reached(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT r.doc_id, l.other_id FROM reached r JOIN links l ON l.doc_id = r.other_id
)
SELECT
    d.doc_id,
    coalesce(size, 0) AS n_shingles,
    (SELECT min(other_id) FROM reached r WHERE r.doc_id = d.doc_id) AS component_id,
    (SELECT count(*) FROM links l WHERE l.doc_id = d.doc_id) AS n_links
FROM documents d LEFT JOIN sizes USING (doc_id)
"""
