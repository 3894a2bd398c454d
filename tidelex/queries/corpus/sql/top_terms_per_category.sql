-- uses: document_jaccard, least_stems
SELECT category, row_number() OVER (PARTITION BY category ORDER BY jaccard DESC, term_id)::INT AS place,
    term_id, stem, n_both, jaccard
FROM document_jaccard LEFT JOIN least_stems USING (term_id)
QUALIFY place <= 20
