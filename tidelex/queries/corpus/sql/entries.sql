WITH pieces AS (
    SELECT fields[1] AS doc_id, unnest(fields[2:]) AS entry
    FROM (SELECT regexp_extract_all(line, '[^[:space:]]+') AS fields FROM vector_lines)
), parsed AS (
    SELECT doc_id, split_part(entry, ':', 1) AS term_id,
        try_cast(regexp_extract(entry, '^[^:]*:([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)$', 1) AS DOUBLE) AS weight
    FROM pieces
)
SELECT doc_id, term_id, CASE WHEN isfinite(weight) THEN weight END AS weight
FROM parsed
