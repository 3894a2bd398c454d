-- uses: reports
SELECT * FROM reports
WHERE sog >= 2 AND heading >= 0 AND heading < 360 AND courseoverground >= 0 AND courseoverground < 360
