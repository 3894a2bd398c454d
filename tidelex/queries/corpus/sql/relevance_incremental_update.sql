-- uses: document_jaccard
SELECT * FROM document_jaccard
