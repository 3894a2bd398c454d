-- uses: assignments, entries
SELECT doc_id, category, term_id, n_assignments
FROM (SELECT doc_id, category, count(*) AS n_assignments FROM assignments GROUP BY ALL)
JOIN entries USING (doc_id)
