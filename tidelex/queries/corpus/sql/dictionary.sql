SELECT fields[2] AS term_id, fields[1] AS stem
FROM (SELECT regexp_extract_all(line, '[^[:space:]]+') AS fields FROM stem_lines)
WHERE len(fields) >= 2
