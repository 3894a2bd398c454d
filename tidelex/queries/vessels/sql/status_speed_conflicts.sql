-- uses: reports
SELECT mmsi, date, count(*) AS n_at_rest, count(*) FILTER (sog > 3) AS n_conflicts, max(sog) AS max_sog
FROM reports
WHERE mmsi IS NOT NULL AND date IS NOT NULL AND sog IS NOT NULL AND status IN ('1', '5')
GROUP BY ALL
HAVING n_conflicts > 0
