-- uses: entries
SELECT DISTINCT doc_id, term_id FROM entries
