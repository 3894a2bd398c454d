-- uses: reports
SELECT "timestamp", station, mmsi, heading_deg, course_deg FROM reports
