-- uses: doc_categories, doc_terms
WITH training AS (
    SELECT * FROM doc_categories JOIN doc_terms USING (doc_id) WHERE right(doc_id, 1) NOT IN ('1', '6')
), totals AS (SELECT count(DISTINCT doc_id) AS n_docs, count(DISTINCT term_id) AS n_vocabulary FROM training),
classes AS (SELECT category, count(DISTINCT doc_id) AS n_members, count(*) AS n_terms FROM training GROUP BY ALL),
seen AS (SELECT category, term_id, count(*) AS n_seen FROM training GROUP BY ALL),
unseen_terms AS (
    SELECT *, term_id IN (SELECT term_id FROM training) AS is_known FROM doc_terms ANTI JOIN training USING (doc_id)
), scores AS (
    SELECT doc_id, category,
        any_value(ln(n_members / n_docs))
        + sum(CASE WHEN is_known THEN ln((coalesce(n_seen, 0) + 1) / (n_terms + n_vocabulary)) ELSE 0 END) AS score
    FROM (SELECT * FROM unseen_terms, classes, totals) LEFT JOIN seen USING (category, term_id)
    GROUP BY doc_id, category
)
SELECT doc_id, row_number() OVER (PARTITION BY doc_id ORDER BY round(score, 6) DESC, category)::INT AS place,
    category, score
FROM scores
QUALIFY place <= 3
