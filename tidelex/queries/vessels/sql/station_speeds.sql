-- uses: reports
SELECT date, mmsi, speedoverground AS sog FROM reports WHERE station_number = 8006
