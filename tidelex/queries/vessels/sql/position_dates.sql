-- uses: reports
SELECT "timestamp", station, mmsi, date FROM reports
