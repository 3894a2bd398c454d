-- uses: doc_categories
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY category) AS n FROM doc_categories)
SELECT a.category AS category_a, b.category AS category_b, a.n AS n_a, b.n AS n_b, count(*) AS n_both,
    count(*) / (a.n + b.n - count(*)) AS jaccard
FROM sized a JOIN sized b ON a.doc_id = b.doc_id AND a.category < b.category
GROUP BY a.category, b.category, a.n, b.n
