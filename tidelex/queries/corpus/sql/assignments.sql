SELECT fields[2] AS doc_id, fields[1] AS category
FROM (SELECT regexp_extract_all(line, '[^[:space:]]+') AS fields FROM category_lines)
WHERE len(fields) >= 2
