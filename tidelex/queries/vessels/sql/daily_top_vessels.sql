-- uses: reports
SELECT station, date, row_number() OVER (PARTITION BY station, date ORDER BY count(*) DESC, mmsi)::INT AS place,
    mmsi, count(*) AS n_positions, count(*) / sum(count(*)) OVER (PARTITION BY station, date) AS share
FROM reports
WHERE station IS NOT NULL AND date IS NOT NULL AND mmsi IS NOT NULL
GROUP BY station, date, mmsi
QUALIFY place <= 3
