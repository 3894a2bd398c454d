-- uses: reports
WITH RECURSIVE busy AS (
    SELECT [floor(latitude * 128)::INT, floor(longitude * 128)::INT] AS cell, count(DISTINCT mmsi) AS n_vessels
    FROM reports
    WHERE has_position AND sog < 1
    GROUP BY ALL
    HAVING n_vessels >= 2
), touching AS (
    SELECT a.cell, b.cell AS other
    FROM busy a JOIN busy b ON abs(a.cell[1] - b.cell[1]) <= 1 AND abs(a.cell[2] - b.cell[2]) <= 1
), reachable AS (
    SELECT cell, cell AS other FROM busy
    UNION
    SELECT reachable.cell, touching.other FROM reachable JOIN touching ON reachable.other = touching.cell
)
SELECT cell[1] AS cell_y, cell[2] AS cell_x, n_vessels, min(other)[1] AS area_y, min(other)[2] AS area_x,
    count(*) AS n_cells
FROM busy JOIN reachable USING (cell)
GROUP BY cell, n_vessels
