-- uses: reports
WITH heard AS (
    SELECT station_number, mmsi, report_time, count(*) OVER (PARTITION BY station_number) AS n
    FROM reports
    WHERE station_number IS NOT NULL AND mmsi IS NOT NULL AND report_time IS NOT NULL
    GROUP BY station_number, mmsi, report_time
)
SELECT a.station_number AS station_a, b.station_number AS station_b, a.n AS n_a, b.n AS n_b, count(*) AS n_both,
    count(*) / (a.n + b.n - count(*)) AS jaccard
FROM heard a JOIN heard b USING (mmsi, report_time)
WHERE a.station_number < b.station_number
GROUP BY a.station_number, b.station_number, a.n, b.n
