-- uses: track_points
WITH earliest AS (
    SELECT *, date_trunc('minute', report_time) AS minute_start
    FROM track_points
    QUALIFY row_number() OVER (PARTITION BY mmsi, minute_start ORDER BY report_time) = 1
), pairs AS (
    SELECT a.mmsi AS mmsi_a, b.mmsi AS mmsi_b, minute_start,
        2 * 6371000 * asin(sqrt(least(1, pow(sin(radians(b.latitude - a.latitude) / 2), 2)
            + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)
        ))) AS distance_m
    FROM earliest a JOIN earliest b USING (minute_start)
    WHERE a.mmsi < b.mmsi AND a.sog >= 2 AND b.sog >= 2
)
SELECT mmsi_a, mmsi_b, minute_start::DATE AS utc_date, count(*) AS n_minutes, min(minute_start) AS first_minute,
    min(distance_m) AS min_distance_m
FROM pairs
WHERE distance_m <= 500
GROUP BY ALL
