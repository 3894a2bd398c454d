-- uses: legs
SELECT mmsi, report_time AS from_time, to_time, length_m AS distance_m, length_m / duration_s * 3600 / 1852 AS implied_knots
FROM legs
WHERE length_m > 1000 AND implied_knots > 60
