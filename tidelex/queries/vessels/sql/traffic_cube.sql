-- uses: reports
SELECT grouping(station) = 0 AS by_station, grouping(date) = 0 AS by_date, grouping(status) = 0 AS by_status,
    station, date, status, count(*) AS n_positions, count(DISTINCT mmsi) AS n_vessels, avg(sog) AS avg_sog
FROM reports
GROUP BY CUBE (station, date, status)
HAVING count(*) > 0
