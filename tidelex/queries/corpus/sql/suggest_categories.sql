-- uses: document_jaccard
WITH scores AS (
    SELECT doc_id, category, sum(jaccard) AS score
    FROM doc_terms JOIN document_jaccard USING (term_id)
    WHERE doc_id NOT IN (SELECT doc_id FROM assignments)
    GROUP BY ALL
)
SELECT doc_id, row_number() OVER (PARTITION BY doc_id ORDER BY round(score, 9) DESC, category)::INT AS place,
    category, score
FROM scores
QUALIFY place <= 3
