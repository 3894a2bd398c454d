-- uses: reports
WITH checked AS (
    SELECT station, 'timestamp' AS field, raw_text[1] AS text, CASE WHEN report_time IS NOT NULL THEN true END AS usable
    FROM reports
    UNION ALL SELECT station, 'longitude', raw_text[4], abs(longitude) <= 180 FROM reports
    UNION ALL SELECT station, 'latitude', raw_text[5], abs(latitude) <= 90 FROM reports
    UNION ALL SELECT station, 'speedoverground', raw_text[6], speedoverground >= 0 AND speedoverground < 102.3 FROM reports
    UNION ALL SELECT station, 'courseoverground', raw_text[7], courseoverground >= 0 AND courseoverground < 360 FROM reports
    UNION ALL SELECT station, 'heading', raw_text[8], heading >= 0 AND heading < 360 FROM reports
)
SELECT station, field, count(*) FILTER (text = '') AS n_missing,
    count(*) FILTER (text <> '' AND usable IS NULL) AS n_unreadable,
    count(*) FILTER (NOT usable) AS n_out_of_range, count(*) FILTER (usable) AS n_usable
FROM checked
GROUP BY ALL
