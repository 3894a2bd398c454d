-- uses: reports
SELECT station, date, count(*) AS n_positions
FROM reports
GROUP BY ALL
ORDER BY date NULLS FIRST, station NULLS FIRST
