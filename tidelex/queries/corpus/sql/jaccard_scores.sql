-- uses: with_term_counts
SELECT category, term_id, n_both / nullif(n_category + n_term - n_both, 0) AS jaccard
FROM with_term_counts
