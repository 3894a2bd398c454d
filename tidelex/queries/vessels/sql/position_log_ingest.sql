-- uses: reports
WITH judged AS (
    SELECT date, mmsi, CASE
        WHEN report_time IS NULL THEN 'no_time'
        WHEN station IS NULL THEN 'no_station'
        WHEN mmsi IS NULL OR NOT regexp_full_match(mmsi, '\d{9}') THEN 'bad_mmsi'
        WHEN NOT has_position THEN 'no_position'
        WHEN row_number() OVER (PARTITION BY raw_text ORDER BY delivered_at) = 1 THEN 'stored'
        ELSE 'repeat'
    END AS outcome
    FROM reports
)
SELECT date, outcome, count(*) AS n_rows, count(DISTINCT mmsi) AS n_vessels FROM judged GROUP BY ALL
