-- uses: track_points
WITH flagged AS (
    SELECT *, coalesce(
        sog < 1 AND lag(sog) OVER track < 1 AND report_time <= lag(report_time) OVER track + INTERVAL 30 MINUTES, false
    ) AS continues
    FROM track_points
    WHERE sog IS NOT NULL
    WINDOW track AS (PARTITION BY mmsi ORDER BY report_time)
), runs AS (
    SELECT *, sum((NOT continues)::INT) OVER (PARTITION BY mmsi ORDER BY report_time) AS run FROM flagged
)
SELECT mmsi, min(report_time) AS start_time, max(report_time) AS end_time, count(*) AS n_points,
    avg(latitude) AS latitude, avg(longitude) AS longitude,
    arg_min(cell_y, report_time) AS cell_y, arg_min(cell_x, report_time) AS cell_x
FROM runs
WHERE sog < 1
GROUP BY mmsi, run
HAVING end_time >= start_time + INTERVAL 15 MINUTES
