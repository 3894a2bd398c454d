-- uses: reports
SELECT mmsi, count(*) AS n_positions FROM reports GROUP BY ALL ORDER BY n_positions DESC, mmsi NULLS FIRST LIMIT 1
