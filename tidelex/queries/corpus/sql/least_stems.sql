-- uses: dictionary
SELECT term_id, min(stem) AS stem FROM dictionary GROUP BY ALL
