-- uses: assignments, entries, dictionary
SELECT * FROM (
    SELECT 'doc_without_terms' AS problem, doc_id AS id, count(*) AS n
    FROM assignments ANTI JOIN entries USING (doc_id) GROUP BY doc_id
    UNION ALL
    SELECT 'doc_without_category', doc_id, count(*) FROM entries ANTI JOIN assignments USING (doc_id) GROUP BY doc_id
    UNION ALL
    SELECT 'term_without_stem', term_id, count(*) FROM entries ANTI JOIN dictionary USING (term_id) GROUP BY term_id
    UNION ALL
    SELECT 'term_listed_again', term_id, count(*) FROM dictionary GROUP BY term_id HAVING count(*) > 1
    UNION ALL
    SELECT 'repeated_assignment', doc_id, count(*) - count(DISTINCT category) FROM assignments GROUP BY doc_id
    UNION ALL
    SELECT 'repeated_entry', doc_id, count(*) - count(DISTINCT term_id) FROM entries GROUP BY doc_id
)
WHERE n > 0
