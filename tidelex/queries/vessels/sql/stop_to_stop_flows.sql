-- uses: stops
WITH passages AS (
    SELECT mmsi, lag(cell_y) OVER vessel AS from_y, lag(cell_x) OVER vessel AS from_x, cell_y AS to_y, cell_x AS to_x,
        (epoch_us(start_time) - epoch_us(lag(end_time) OVER vessel)) / 3.6e9 AS duration_h
    FROM stops
    WINDOW vessel AS (PARTITION BY mmsi ORDER BY start_time)
)
SELECT from_y, from_x, to_y, to_x, count(*) AS n_passages, count(DISTINCT mmsi) AS n_vessels,
    median(duration_h) AS median_hours
FROM passages
WHERE from_y <> to_y OR from_x <> to_x
GROUP BY ALL
