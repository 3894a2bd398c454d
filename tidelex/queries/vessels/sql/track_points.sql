-- uses: reports
SELECT mmsi, report_time, latitude, longitude, min(sog) OVER (PARTITION BY mmsi, report_time) AS sog,
    floor(latitude * 16)::INT AS cell_y, floor(longitude * 16)::INT AS cell_x
FROM reports
WHERE mmsi IS NOT NULL AND report_time IS NOT NULL AND has_position
QUALIFY row_number() OVER (PARTITION BY mmsi, report_time ORDER BY latitude, longitude) = 1
