-- uses: report_pairs
SELECT mmsi, date, sog_a, sog_b, pair_sog, count(*) AS n_pairs FROM report_pairs GROUP BY ALL
