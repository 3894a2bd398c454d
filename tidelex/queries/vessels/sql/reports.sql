WITH texts AS (
    SELECT nullif(COLUMNS(['timestamp', 'station', 'mmsi', 'status']), ''), delivered_at,
        list_transform(
            ["timestamp", station, mmsi, longitude, latitude, speedoverground, courseoverground, heading, status],
            lambda text: coalesce(text, '')
        ) AS raw_text,
        regexp_replace("timestamp", '^[[:space:]]+|[[:space:]]+$', '', 'g') AS written,
        try_cast(regexp_extract(
            COLUMNS(['longitude', 'latitude', 'speedoverground', 'courseoverground', 'heading']),
            '^[[:space:]]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[[:space:]]*$', 1
        ) AS DOUBLE)
    FROM position_log
), parts AS (
    SELECT "timestamp", station, mmsi, status, delivered_at::TIMESTAMP AS delivered_at, raw_text,
        try_cast(regexp_extract(station, '^[[:space:]]*([+-]?\d+)[[:space:]]*$', 1) AS INT) AS station_number,
        CASE WHEN written NOT LIKE '0000%'
            THEN try_cast(regexp_extract(written, '^(\d{4}-\d\d-\d\d)([ T]|$)', 1) AS DATE) END AS date,
        regexp_extract(
            written,
            '^.{11}((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)(?:Z|([+-])((?:0\d|1[0-7]):[0-5]\d|18:00))?$',
            ['clock', 'sign', 'shift']
        ) AS time_parts,
        nullif(nullif(
            COLUMNS(['longitude', 'latitude', 'speedoverground', 'courseoverground', 'heading']), 'inf'::DOUBLE
        ), '-inf'::DOUBLE)
    FROM texts
)
SELECT * EXCLUDE (time_parts),
    date + try_cast(time_parts.clock AS TIME) + to_microseconds(
        coalesce(epoch_us(try_cast(time_parts.shift || ':00' AS TIME)), 0) * if(time_parts.sign = '+', -1, 1)
    ) AS report_time,
    CASE WHEN speedoverground >= 0 AND speedoverground < 102.3 THEN speedoverground END AS sog,
    coalesce(abs(latitude) <= 90 AND abs(longitude) <= 180, false) AS has_position,
    if(heading >= 361, heading % 360, heading) AS heading_deg,
    if(courseoverground >= 361, courseoverground % 360, courseoverground) AS course_deg,
    abs(heading_deg - course_deg) AS abs_gap
FROM parts
