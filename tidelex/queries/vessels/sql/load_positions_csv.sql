WITH split AS (
    SELECT *, list_transform(
        regexp_extract_all(',' || line, ',("[^"]*"|[^,]*)', 1), lambda field: regexp_replace(field, '^"(.*)"$', '\1')
    ) AS fields
    FROM backfill_lines
), headers AS (
    SELECT file_name, arg_min(line, line_no) AS header, list_transform(
        arg_min(fields, line_no), lambda name: translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    ) AS names
    FROM split
    GROUP BY file_name
), texts AS (
    SELECT file_name, line_no, list_transform(
        ['timestamp', 'station', 'mmsi', 'longitude', 'latitude', 'speedoverground', 'courseoverground', 'heading', 'status'],
        lambda name: nullif(fields[list_position(names, name)], '')
    ) AS text
    FROM split JOIN headers USING (file_name)
    WHERE line <> header AND regexp_matches(line, '[^[:space:]]')
), typed AS (
    SELECT *, list_transform(
        list_transform(text, lambda value: try_cast(
            regexp_extract(value, '^[[:space:]]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[[:space:]]*$', 1) AS DOUBLE
        )),
        lambda value: CASE WHEN isfinite(value) THEN value END
    ) AS number
    FROM texts
)
SELECT file_name, line_no, text[1] AS "timestamp", text[2] AS station, text[3] AS mmsi, number[4] AS longitude,
    number[5] AS latitude, number[6] AS speedoverground, number[7] AS courseoverground, number[8] AS heading,
    text[9] AS status
FROM typed
