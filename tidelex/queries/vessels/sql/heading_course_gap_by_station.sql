-- uses: reports
SELECT station, avg(abs_gap) AS avg_abs_gap
FROM reports
GROUP BY ALL
ORDER BY avg_abs_gap DESC NULLS LAST, station NULLS FIRST
