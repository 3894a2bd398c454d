-- uses: term_associations
WITH RECURSIVE links AS (
    SELECT term_a AS term_id, term_b AS other FROM term_associations
    UNION ALL
    SELECT term_b, term_a FROM term_associations
), reachable AS (
    SELECT term_id, term_id AS other FROM links
    UNION
    SELECT reachable.term_id, links.other FROM reachable JOIN links ON reachable.other = links.term_id
)
SELECT term_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS n_terms, n_links
FROM (SELECT term_id, min(other) AS cluster_id FROM reachable GROUP BY ALL)
JOIN (SELECT term_id, count(*) AS n_links FROM links GROUP BY ALL) USING (term_id)
