WITH products AS (
    SELECT date_trunc('month', txn_date)::DATE AS month, branch, replace(sku, '_old', '') AS sku,
           sum(amount) AS sold
    FROM {{valid_invoices}}
    LEFT JOIN (SELECT customer_code, min(branch) AS branch FROM customer_accounts GROUP BY ALL)
        USING (customer_code)
    WHERE txn_date IS NOT NULL AND sku IS NOT NULL
    GROUP BY ALL
)
SELECT month, branch,
       (row_number() OVER (PARTITION BY month, branch ORDER BY sold DESC, sku))::INTEGER
           AS position,
       sku, sold::DOUBLE AS sales,
       sold / nullif(sum(sold) OVER (PARTITION BY month, branch), 0) AS share
FROM products
QUALIFY position <= 10
