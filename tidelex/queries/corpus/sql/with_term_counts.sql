-- uses: with_category_counts
SELECT *
FROM with_category_counts
JOIN (SELECT term_id, count(*) AS n_term FROM entries GROUP BY ALL) USING (term_id)
