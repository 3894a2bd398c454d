-- uses: with_term_counts, dictionary
SELECT category, term_id, stem, n_both, n_category, n_term,
    n_both / nullif(n_category + n_term - n_both, 0) AS jaccard
FROM with_term_counts JOIN dictionary USING (term_id)
