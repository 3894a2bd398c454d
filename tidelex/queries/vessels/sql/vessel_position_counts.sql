-- uses: reports
SELECT mmsi, count(*) AS n_positions, count(DISTINCT station) AS n_stations, count(DISTINCT date) AS n_dates,
    min(report_time) AS first_time, max(report_time) AS last_time, rank() OVER (ORDER BY count(*) DESC) AS place
FROM reports
GROUP BY mmsi
