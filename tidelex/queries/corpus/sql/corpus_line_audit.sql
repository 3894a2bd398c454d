WITH lines AS (
    SELECT 'category_lines' AS source, file_name, line FROM category_lines
    UNION ALL SELECT 'vector_lines', file_name, line FROM vector_lines
    UNION ALL SELECT 'stem_lines', file_name, line FROM stem_lines
)
SELECT source, file_name, count(*) AS n_lines,
    count(*) FILTER (len(fields) = 0) AS n_blank,
    count(*) FILTER (len(fields) = 1) AS n_one_field,
    count(DISTINCT fields) FILTER (len(fields) > 1) AS n_distinct,
    n_lines - n_blank - n_one_field - n_distinct AS n_repeats
FROM (SELECT *, regexp_extract_all(line, '[^[:space:]]+') AS fields FROM lines)
GROUP BY source, file_name
