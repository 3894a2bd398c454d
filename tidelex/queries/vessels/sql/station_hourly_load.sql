-- uses: reports
WITH hourly AS (
    SELECT station_number, date_trunc('hour', report_time) AS hour_start, count(*) AS n_positions,
        count(DISTINCT mmsi) AS n_vessels
    FROM reports
    WHERE station_number IS NOT NULL AND report_time IS NOT NULL
    GROUP BY ALL
)
SELECT *, coalesce(sum(n_positions) OVER day_before, 0)::BIGINT AS n_prior, 24 * n_positions / nullif(n_prior, 0) AS ratio
FROM hourly
WINDOW day_before AS (
    PARTITION BY station_number ORDER BY hour_start RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 HOUR PRECEDING
)
