-- uses: cooccurrence_counts
SELECT *
FROM cooccurrence_counts
JOIN (SELECT category, count(*) AS n_category FROM assignments GROUP BY ALL) USING (category)
