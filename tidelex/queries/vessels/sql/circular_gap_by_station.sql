-- uses: moving_reports
SELECT station, count(*) AS n_positions, avg(angle) AS avg_angle, median(angle) AS median_angle
FROM (SELECT station, least(abs_gap, 360 - abs_gap) AS angle FROM moving_reports)
GROUP BY ALL
