WITH assortments AS (
    SELECT *, count(*) OVER (PARTITION BY customer_code) AS size
    FROM (SELECT DISTINCT customer_code, sku FROM {{goods_lines}}
          WHERE customer_code IS NOT NULL AND sku IS NOT NULL)
    QUALIFY size >= 5
)
SELECT a.customer_code AS code_a, b.customer_code AS code_b, count(*) AS shared,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM assortments a JOIN assortments b ON a.sku = b.sku AND a.customer_code < b.customer_code
GROUP BY code_a, code_b, a.size, b.size
HAVING count(*) * 10 >= (a.size + b.size - count(*)) * 6
