WITH contents AS (
    SELECT DISTINCT invoice_no, sku FROM {{goods_lines}}
    WHERE invoice_no IS NOT NULL AND sku IS NOT NULL
),
leads AS (
    SELECT *, count(*) OVER (PARTITION BY if_sku_a, if_sku_b) AS holding
    FROM (SELECT invoice_no, sku AS if_sku_a, NULL AS if_sku_b FROM contents
          UNION ALL
          SELECT invoice_no, a.sku, b.sku
          FROM contents a JOIN contents b USING (invoice_no) WHERE a.sku < b.sku)
    QUALIFY holding >= 10
),
followers AS (
    SELECT *, count(*) OVER (PARTITION BY sku) / count(DISTINCT invoice_no) OVER () AS share
    FROM contents
)
SELECT if_sku_a, if_sku_b, sku AS then_sku, count(*) AS baskets, count(*) / holding AS confidence,
       count(*) / holding / share AS lift
FROM leads JOIN followers USING (invoice_no)
WHERE sku <> if_sku_a AND sku IS DISTINCT FROM if_sku_b
GROUP BY if_sku_a, if_sku_b, sku, holding, share
HAVING count(*) >= 10 AND count(*) * 10 >= holding * 3
