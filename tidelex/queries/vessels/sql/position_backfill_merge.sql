-- uses: reports, load_positions_csv
WITH logged AS (
    SELECT station, mmsi, report_time, latitude, longitude, speedoverground, courseoverground, heading, status
    FROM reports
    QUALIFY row_number() OVER (
        PARTITION BY station, mmsi, report_time
        ORDER BY delivered_at DESC, latitude DESC NULLS LAST, longitude DESC NULLS LAST, speedoverground DESC NULLS LAST,
            courseoverground DESC NULLS LAST, heading DESC NULLS LAST, status DESC NULLS LAST
    ) = 1
), sent AS (
    SELECT *, regexp_extract(
        "timestamp",
        '^[[:space:]]*(\d{4}-\d\d-\d\d[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)'
            || '(?:Z|([+-])((?:0\d|1[0-7]):[0-5]\d|18:00))?[[:space:]]*$',
        ['clock', 'sign', 'shift']
    ) AS parts
    FROM load_positions_csv
), resent AS (
    SELECT station, mmsi,
        try_cast(parts.clock AS TIMESTAMP) + to_microseconds(
            coalesce(epoch_us(try_cast(parts.shift || ':00' AS TIME)), 0) * if(parts.sign = '+', -1, 1)
        ) AS report_time,
        latitude, longitude, speedoverground, courseoverground, heading, status
    FROM sent
    WHERE parts.clock NOT LIKE '0000%'
    QUALIFY row_number() OVER (PARTITION BY station, mmsi, report_time ORDER BY file_name DESC, line_no DESC) = 1
), merged AS (
    SELECT *, 'kept' AS action FROM logged ANTI JOIN resent USING (station, mmsi, report_time)
    UNION ALL SELECT *, 'inserted' FROM resent ANTI JOIN logged USING (station, mmsi, report_time)
    UNION ALL SELECT *, 'replaced' FROM resent SEMI JOIN logged USING (station, mmsi, report_time)
)
SELECT * FROM merged WHERE station IS NOT NULL AND mmsi IS NOT NULL AND report_time IS NOT NULL
