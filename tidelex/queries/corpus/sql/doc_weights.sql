-- uses: entries
SELECT doc_id, term_id, max(weight) AS weight FROM entries WHERE weight > 0 GROUP BY ALL
