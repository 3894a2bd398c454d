-- uses: doc_categories, doc_terms
WITH labelled AS (SELECT * FROM doc_terms WHERE doc_id IN (SELECT doc_id FROM doc_categories)),
support AS (SELECT greatest(5, count(DISTINCT doc_id) / 200) AS min_docs FROM labelled),
frequent AS (
    SELECT * FROM labelled QUALIFY count(*) OVER (PARTITION BY term_id) >= (SELECT min_docs FROM support)
), pairs AS (
    SELECT a.doc_id, a.term_id AS term_a, b.term_id AS term_b
    FROM frequent a JOIN frequent b ON a.doc_id = b.doc_id AND a.term_id < b.term_id
)
SELECT term_a, term_b, category, n_pair, n_rule, n_rule / n_pair AS confidence
FROM (SELECT term_a, term_b, category, count(*) AS n_rule FROM pairs JOIN doc_categories USING (doc_id) GROUP BY ALL)
JOIN (SELECT term_a, term_b, count(*) AS n_pair FROM pairs GROUP BY ALL) USING (term_a, term_b)
WHERE n_rule >= (SELECT min_docs FROM support) AND 5 * n_rule >= 4 * n_pair
