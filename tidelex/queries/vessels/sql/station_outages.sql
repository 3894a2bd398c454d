-- uses: reports
SELECT *, (epoch_us(silent_until) - epoch_us(silent_from)) / 1e6 AS seconds
FROM (
    SELECT station_number, lag(report_time) OVER (PARTITION BY station_number ORDER BY report_time) AS silent_from,
        report_time AS silent_until
    FROM reports
    WHERE station_number IS NOT NULL AND report_time IS NOT NULL
)
WHERE silent_until > silent_from + INTERVAL 2 HOURS
