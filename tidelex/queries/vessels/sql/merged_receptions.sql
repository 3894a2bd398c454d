-- uses: reports
SELECT mmsi, report_time, count(*) AS n_reports, list_sort(list_distinct(list(station_number))) AS stations,
    min(delivered_at) AS first_delivered
FROM reports
WHERE mmsi IS NOT NULL AND report_time IS NOT NULL
GROUP BY ALL
