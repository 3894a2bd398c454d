-- uses: reports
SELECT mmsi, date, a.speedoverground AS sog_a, b.speedoverground AS sog_b, (sog_a + sog_b) / 2 AS pair_sog
FROM reports a JOIN reports b USING (mmsi, date)
WHERE a.station_number = 8006 AND b.station_number = 10003
