-- uses: reports
WITH statuses AS (
    SELECT mmsi, report_time, min(status) AS status
    FROM reports
    WHERE mmsi IS NOT NULL AND report_time IS NOT NULL AND status IS NOT NULL
    GROUP BY ALL
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY mmsi ORDER BY report_time)
        - row_number() OVER (PARTITION BY mmsi, status ORDER BY report_time) AS run
    FROM statuses
), episodes AS (
    SELECT mmsi, min(report_time) AS start_time, status, max(report_time) AS last_time, count(*) AS n_times
    FROM runs
    GROUP BY mmsi, status, run
)
SELECT *, lead(status) OVER vessel AS next_status, lead(start_time) OVER vessel AS end_time
FROM episodes
WINDOW vessel AS (PARTITION BY mmsi ORDER BY start_time)
