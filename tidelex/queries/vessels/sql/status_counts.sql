-- uses: reports
SELECT status, count(*) AS n_positions, count(DISTINCT mmsi) AS n_vessels, count(*) / sum(count(*)) OVER () AS share
FROM reports
GROUP BY status
