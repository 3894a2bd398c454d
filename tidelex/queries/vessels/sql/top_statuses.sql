-- uses: reports
SELECT status, count(*) AS n_positions FROM reports GROUP BY ALL ORDER BY n_positions DESC, status NULLS FIRST LIMIT 3
