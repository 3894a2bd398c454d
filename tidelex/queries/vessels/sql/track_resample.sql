-- uses: legs
WITH marks AS (
    SELECT *, time_bucket(INTERVAL 10 MINUTES, report_time) + to_minutes(unnest([10, 20, 30])) AS mark_time
    FROM legs
    WHERE duration_s <= 1800
), inside AS (
    SELECT *, (epoch_us(mark_time) - epoch_us(report_time)) / 1e6 / duration_s AS progress
    FROM marks
    WHERE mark_time < to_time
)
SELECT mmsi, mark_time, latitude + (to_latitude - latitude) * progress AS latitude,
    longitude + (to_longitude - longitude) * progress AS longitude, true AS interpolated
FROM inside
UNION ALL
SELECT mmsi, report_time, latitude, longitude, false FROM legs WHERE epoch_us(report_time) % 600000000 = 0
