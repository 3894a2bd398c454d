-- uses: reports
SELECT "timestamp", station, mmsi, abs_gap FROM reports
