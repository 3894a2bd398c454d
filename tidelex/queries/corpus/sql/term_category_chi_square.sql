-- uses: doc_categories, doc_terms
WITH pairs AS (SELECT * FROM doc_categories JOIN doc_terms USING (doc_id)),
counts AS (
    SELECT *, (SELECT count(DISTINCT doc_id) FROM pairs)::DOUBLE AS n
    FROM (SELECT category, term_id, count(*) AS n_both FROM pairs GROUP BY ALL)
    JOIN (SELECT category, count(DISTINCT doc_id)::DOUBLE AS c FROM pairs GROUP BY ALL) USING (category)
    JOIN (SELECT term_id, count(DISTINCT doc_id)::DOUBLE AS t FROM pairs GROUP BY ALL) USING (term_id)
)
SELECT category, term_id, n_both,
    n * pow(n * n_both - c * t, 2) / nullif(c * t * (n - c) * (n - t), 0) AS chi_square,
    n * n_both / (c * t) AS lift
FROM counts
