SELECT report_date, txn_date, customer_code, sku, sku_name,
       sum(CASE stock WHEN 'FG' THEN value ELSE 0 END) AS good_returns,
       sum(CASE stock WHEN 'BO' THEN value ELSE 0 END) AS bad_returns
FROM {{graded_returns}}
WHERE NOT listed AND stock IS NOT NULL AND txn_date IS NOT NULL
  AND customer_code IS NOT NULL AND sku IS NOT NULL AND sku_name IS NOT NULL
GROUP BY ALL
