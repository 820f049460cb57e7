-- Customers linked through shared normalized emails: the transitive closure of the
-- links, each customer labelled with the smallest id it reaches.
WITH RECURSIVE pairs AS (
    SELECT DISTINCT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_norm, customer_id
    FROM customer_load WHERE customer_id IS NOT NULL AND email IS NOT NULL
),
links AS (
    SELECT DISTINCT a.customer_id AS src, b.customer_id AS dst
    FROM pairs a JOIN pairs b ON a.email_norm = b.email_norm
    WHERE a.email_norm <> ''
),
reach(node, other) AS (
    SELECT src, dst FROM links
    UNION
    SELECT r.node, l.dst FROM reach r JOIN links l ON r.other = l.src
),
labelled AS (
    SELECT node AS customer_id, min(other) AS cluster_id FROM reach GROUP BY node
)
SELECT customer_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM labelled
QUALIFY count(*) OVER (PARTITION BY cluster_id) > 1
