-- uses: doc_categories
WITH RECURSIVE sized AS (SELECT *, count(*) OVER (PARTITION BY category) AS n_docs FROM doc_categories),
parents AS (
    SELECT child.category, larger.category AS parent
    FROM sized child JOIN sized larger ON child.doc_id = larger.doc_id AND child.n_docs < larger.n_docs
    GROUP BY child.category, child.n_docs, larger.category, larger.n_docs
    HAVING 10 * count(*) >= 9 * child.n_docs
    QUALIFY row_number() OVER (PARTITION BY child.category ORDER BY larger.n_docs, larger.category) = 1
), nodes AS (
    SELECT * FROM (SELECT DISTINCT category, n_docs FROM sized) LEFT JOIN parents USING (category)
), tree AS (
    SELECT *, category AS root, 0 AS depth FROM nodes WHERE parent IS NULL
    UNION ALL
    SELECT nodes.*, tree.root, tree.depth + 1 FROM nodes JOIN tree ON nodes.parent = tree.category
)
SELECT * FROM tree
