WITH RECURSIVE tied AS (
    SELECT DISTINCT sku AS one, unnest([sku, item_code, replace(sku, '_old', '')]) AS other
    FROM {{goods_lines}}
),
links AS (SELECT * FROM (SELECT one, other FROM tied UNION SELECT other, one FROM tied)),
reach AS (
    SELECT other AS code, other AS reached FROM tied WHERE other IS NOT NULL
    UNION
    SELECT code, other FROM reach JOIN links ON one = reached WHERE other IS NOT NULL
)
SELECT code, min(reached) AS family_code, count(*) AS family_size,
       coalesce(sum(sales), 0)::DOUBLE AS family_sales
FROM reach
LEFT JOIN (SELECT sku, sum(amount) AS sales FROM {{goods_lines}} GROUP BY sku) ON sku = reached
GROUP BY code
