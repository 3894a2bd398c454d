-- uses: document_jaccard
SELECT term_id, count(*) OVER (PARTITION BY term_id) AS n_categories, category, jaccard,
    lead(category) OVER ranking AS second_category, lead(jaccard) OVER ranking AS second_jaccard
FROM document_jaccard
WINDOW ranking AS (PARTITION BY term_id ORDER BY jaccard DESC, category)
QUALIFY row_number() OVER ranking = 1
