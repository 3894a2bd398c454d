-- uses: reports
SELECT station, (floor(least(abs_gap, 360) / 10) * 10)::INT AS gap_from, count(*) AS n_positions,
    count(*) FILTER (heading >= 361 OR courseoverground >= 361) AS n_wrapped, avg(abs_gap) AS avg_abs_gap
FROM reports
WHERE abs_gap IS NOT NULL
GROUP BY ALL
