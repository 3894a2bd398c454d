-- uses: moving_reports
WITH means AS (
    SELECT mmsi, count(*) AS n_positions,
        avg(sin(radians(heading - courseoverground))) AS across, avg(cos(radians(heading - courseoverground))) AS along
    FROM moving_reports
    WHERE mmsi IS NOT NULL
    GROUP BY ALL
)
SELECT mmsi, n_positions, sqrt(across * across + along * along) AS steadiness,
    CASE WHEN steadiness >= 0.001 THEN degrees(atan2(across, along)) END AS bias_deg
FROM means
WHERE n_positions >= 20
