-- uses: with_term_counts, dictionary
SELECT category, n_both, n_category, n_term, stem
FROM with_term_counts JOIN dictionary USING (term_id)
