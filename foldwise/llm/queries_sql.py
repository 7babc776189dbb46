"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

# Match each 50-byte window (100 hex digits) to the first document that contains it.
REMOVE_DUPLICATE_SPANS_SQL = """
WITH texts AS (
    SELECT doc_id, hex(coalesce(text, '')) AS digits FROM documents WHERE doc_id IS NOT NULL
),
bytes AS (
    SELECT doc_id, unnest(range(length(digits) // 2)) AS place,
           unnest(regexp_extract_all(digits, '..')) AS byte
    FROM texts
),
windows AS (
    SELECT *, string_agg(byte, '') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING) AS content
    FROM bytes
),
judged AS (
    SELECT *, length(content) = 100 AND min(doc_id) OVER (PARTITION BY content) < doc_id AS repeats
    FROM windows
),
covered AS (
    SELECT doc_id, place, byte,
           bool_or(repeats) OVER (in_order ROWS 49 PRECEDING) AS removed,
           bool_or(repeats) OVER (in_order ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING) AS continues
    FROM judged WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (removed) AS n_removed,
       count(*) FILTER (removed AND continues IS NOT TRUE) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), '')))
           AS kept_sha256
FROM texts LEFT JOIN covered USING (doc_id) GROUP BY doc_id"""
