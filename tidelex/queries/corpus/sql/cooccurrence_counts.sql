-- uses: assignments, entries
SELECT category, term_id, count(*) AS n_both
FROM assignments JOIN entries USING (doc_id)
GROUP BY ALL
