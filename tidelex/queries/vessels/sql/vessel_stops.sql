-- uses: stops
SELECT mmsi, start_time, end_time, n_points, latitude, longitude FROM stops
