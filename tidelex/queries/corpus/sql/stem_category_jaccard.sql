-- uses: doc_categories, entries, dictionary
WITH doc_stems AS (SELECT DISTINCT doc_id, stem FROM entries JOIN dictionary USING (term_id))
SELECT category, stem, n_both, n_category, n_stem, n_both / (n_category + n_stem - n_both) AS jaccard
FROM (SELECT category, stem, count(*) AS n_both FROM doc_categories JOIN doc_stems USING (doc_id) GROUP BY ALL)
JOIN (SELECT category, count(*) AS n_category FROM doc_categories GROUP BY ALL) USING (category)
JOIN (SELECT stem, count(*) AS n_stem FROM doc_stems GROUP BY ALL) USING (stem)
