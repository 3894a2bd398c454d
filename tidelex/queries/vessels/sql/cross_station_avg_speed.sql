-- uses: report_pairs
SELECT avg(pair_sog) AS avg_sog FROM report_pairs
