-- uses: assignments
SELECT DISTINCT doc_id, category FROM assignments
