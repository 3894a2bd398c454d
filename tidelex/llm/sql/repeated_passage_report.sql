WITH
texts AS (SELECT doc_id, encode(coalesce(text, '')) AS content FROM documents),
places AS (
    SELECT doc_id, i, content[i:i + 99] AS passage
    FROM (SELECT *, unnest(range(1, octet_length(content) + 1)) AS i FROM texts)),
repeats AS (
    SELECT doc_id, i, hex(passage[1:1]) AS byte, octet_length(passage) = 100
        AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, i) > 1 AS starts_repeat
    FROM places),
covered AS (
    SELECT *, bool_or(starts_repeat) OVER (PARTITION BY doc_id ORDER BY i ROWS 99 PRECEDING) AS removed
    FROM repeats),
runs AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY i) AS opens
    FROM covered)
SELECT doc_id, count(i) AS n_bytes, count(i) FILTER (removed) AS n_removed,
    count(i) FILTER (opens) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY i) FILTER (NOT removed), ''))) AS kept_sha256
FROM texts LEFT JOIN runs USING (doc_id) GROUP BY doc_id
