-- uses: doc_categories, doc_weights
WITH profiles AS (
    SELECT category, term_id, sum(weight) AS weight FROM doc_categories JOIN doc_weights USING (doc_id) GROUP BY ALL
), scaled AS (
    SELECT category, term_id, weight / sqrt(sum(weight * weight) OVER (PARTITION BY category)) AS unit FROM profiles
)
SELECT a.category AS category_a, b.category AS category_b, count(*) AS n_shared_terms, sum(a.unit * b.unit) AS cosine
FROM scaled a JOIN scaled b ON a.term_id = b.term_id AND a.category < b.category
GROUP BY ALL
