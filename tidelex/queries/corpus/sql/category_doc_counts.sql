-- uses: assignments, entries
SELECT category, count(*) AS n_category, count(DISTINCT doc_id) AS n_docs,
    count(DISTINCT doc_id) FILTER (doc_id IN (SELECT doc_id FROM entries)) AS n_docs_with_terms
FROM assignments
GROUP BY category
