-- uses: track_points
WITH linked AS (
    SELECT *, lead(report_time) OVER track AS to_time, lead(latitude) OVER track AS to_latitude,
        lead(longitude) OVER track AS to_longitude, lead(cell_y) OVER track AS to_y, lead(cell_x) OVER track AS to_x,
        coalesce(report_time > lag(report_time) OVER track + INTERVAL 30 MINUTES, true) AS starts_trip
    FROM track_points
    WINDOW track AS (PARTITION BY mmsi ORDER BY report_time)
)
SELECT *, sum(starts_trip::INT) OVER (PARTITION BY mmsi ORDER BY report_time)::INT AS trip_no,
    (epoch_us(to_time) - epoch_us(report_time)) / 1e6 AS duration_s,
    2 * 6371000 * asin(sqrt(least(1, pow(sin(radians(to_latitude - latitude) / 2), 2)
        + cos(radians(latitude)) * cos(radians(to_latitude)) * pow(sin(radians(to_longitude - longitude) / 2), 2)
    ))) AS length_m
FROM linked
