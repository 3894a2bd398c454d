-- uses: report_pairs
SELECT mmsi, date, pair_sog, count(*) AS n_pairs FROM report_pairs GROUP BY ALL
