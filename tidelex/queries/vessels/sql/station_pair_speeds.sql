-- uses: reports
SELECT a.station_number AS station_a, b.station_number AS station_b,
    count(DISTINCT (mmsi, date)) AS n_vessel_days, count(*) AS n_pairs,
    avg((a.speedoverground + b.speedoverground) / 2) AS avg_sog
FROM reports a JOIN reports b USING (mmsi, date)
WHERE a.station_number < b.station_number AND a.speedoverground IS NOT NULL AND b.speedoverground IS NOT NULL
GROUP BY ALL
