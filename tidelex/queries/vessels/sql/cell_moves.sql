-- uses: legs
SELECT cell_y, cell_x, to_y, to_x, count(*) AS n_moves
FROM legs
WHERE duration_s <= 1800 AND greatest(abs(to_y - cell_y), abs(to_x - cell_x)) = 1
GROUP BY ALL
