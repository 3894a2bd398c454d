-- uses: doc_terms
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY term_id) AS n FROM doc_terms)
SELECT a.term_id AS term_a, b.term_id AS term_b, count(*) AS n_both, count(*) / (a.n + b.n - count(*)) AS jaccard
FROM sized a JOIN sized b ON a.doc_id = b.doc_id AND a.term_id < b.term_id
GROUP BY a.term_id, b.term_id, a.n, b.n
HAVING n_both >= 3 AND jaccard >= 0.5
