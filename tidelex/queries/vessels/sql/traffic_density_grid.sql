-- uses: legs
SELECT cell_y, cell_x, count(*) AS n_points, count(DISTINCT mmsi) AS n_vessels, avg(sog) AS avg_sog,
    coalesce(sum(duration_s) FILTER (duration_s <= 1800), 0) / 3600 AS vessel_hours
FROM legs
GROUP BY ALL
