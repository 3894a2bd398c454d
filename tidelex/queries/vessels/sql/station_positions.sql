-- uses: reports
SELECT "timestamp", station, mmsi, latitude, longitude FROM reports WHERE station_number = 8006
