WITH RECURSIVE links AS (
    SELECT DISTINCT a.customer_code AS one, b.customer_code AS other
    FROM {{plain_names}} a JOIN {{plain_names}} b USING (city, plain)
    WHERE plain <> ''
),
reach AS (
    SELECT customer_code, customer_code AS reached FROM {{plain_names}}
    UNION
    SELECT customer_code, other FROM reach JOIN links ON one = reached
)
SELECT customer_code, min(reached) AS master_code, count(*) AS cluster_size
FROM reach
GROUP BY customer_code
