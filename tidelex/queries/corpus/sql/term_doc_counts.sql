-- uses: entries, least_stems
SELECT term_id, stem, count(*) AS n_term, count(DISTINCT doc_id) AS n_docs,
    ln((SELECT count(DISTINCT doc_id) FROM entries) / count(DISTINCT doc_id)) AS idf
FROM entries LEFT JOIN least_stems USING (term_id)
GROUP BY term_id, stem
