-- uses: doc_categories, doc_terms
SELECT category, term_id, n_both, n_category, n_term, n_both / (n_category + n_term - n_both) AS jaccard
FROM (SELECT category, term_id, count(*) AS n_both FROM doc_categories JOIN doc_terms USING (doc_id) GROUP BY ALL)
JOIN (SELECT category, count(*) AS n_category FROM doc_categories GROUP BY ALL) USING (category)
JOIN (SELECT term_id, count(*) AS n_term FROM doc_terms GROUP BY ALL) USING (term_id)
