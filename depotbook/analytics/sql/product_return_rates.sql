WITH monthly AS (
    SELECT date_trunc('month', txn_date)::DATE AS month, replace(sku, '_old', '') AS sku,
           coalesce(sum(amount), 0) AS sold, coalesce(sum(good_returns), 0) AS good,
           coalesce(sum(bad_returns), 0) AS bad
    FROM (FROM {{valid_invoices}} UNION ALL BY NAME FROM {{return_totals}})
    WHERE txn_date IS NOT NULL AND sku IS NOT NULL
    GROUP BY ALL
)
SELECT month, sku, sold::DOUBLE AS sales, good::DOUBLE AS good_returns, bad::DOUBLE AS bad_returns,
       CASE WHEN sold > 0 THEN (good + bad) / sold END AS return_rate,
       CASE WHEN sum(sold) OVER recent > 0 THEN sum(good + bad) OVER recent / sum(sold) OVER recent
           END AS three_month_rate
FROM monthly
WINDOW recent AS (PARTITION BY sku ORDER BY month RANGE INTERVAL 2 MONTH PRECEDING)
