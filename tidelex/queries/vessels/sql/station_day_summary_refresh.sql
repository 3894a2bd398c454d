-- uses: reports
SELECT station, date, count(*) AS n_positions, count(DISTINCT mmsi) AS n_vessels, avg(abs_gap) AS avg_abs_gap,
    max(delivered_at)::DATE AS last_load
FROM reports
GROUP BY station, date
