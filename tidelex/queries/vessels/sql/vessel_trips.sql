-- uses: legs
WITH trips AS (
    SELECT mmsi, trip_no, min(report_time) AS start_time, max(report_time) AS end_time, count(*) AS n_points,
        coalesce(sum(length_m) FILTER (duration_s <= 1800), 0) AS distance_m,
        radians(arg_min(latitude, report_time)) AS first_latitude, radians(arg_max(latitude, report_time)) AS last_latitude,
        radians(arg_max(longitude, report_time) - arg_min(longitude, report_time)) AS turn
    FROM legs
    GROUP BY mmsi, trip_no
)
SELECT mmsi, trip_no, start_time, end_time, n_points, distance_m,
    2 * 6371000 * asin(sqrt(least(1,
        pow(sin((last_latitude - first_latitude) / 2), 2) + cos(first_latitude) * cos(last_latitude) * pow(sin(turn / 2), 2)
    ))) AS direct_m
FROM trips
