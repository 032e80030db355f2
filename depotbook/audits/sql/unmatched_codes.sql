WITH lines AS (
    SELECT 'invoice_lines' AS source, * FROM invoice_lines
    UNION ALL BY NAME SELECT 'return_lines' AS source, * FROM return_lines
    UNION ALL BY NAME SELECT 'order_lines' AS source, * FROM order_lines
),
misses AS (
    SELECT source, 'customer_accounts' AS missing_from, customer_code AS code, amount, report_date
    FROM lines ANTI JOIN customer_accounts USING (customer_code)
    UNION ALL
    SELECT source, 'sku_categories', sku, amount, report_date
    FROM lines ANTI JOIN sku_categories USING (sku)
    UNION ALL
    SELECT source, 'price_entries', replace(l.sku, '_old', ''), amount, report_date
    FROM lines l ANTI JOIN price_entries p ON p.sku = replace(l.sku, '_old', '')
    UNION ALL
    SELECT source, 'week_calendar', txn_date::VARCHAR, amount, report_date
    FROM lines ANTI JOIN week_calendar USING (txn_date)
)
SELECT source, missing_from, code, count(*) AS lines, coalesce(sum(amount), 0)::DOUBLE AS amount,
       min(report_date) AS first_report_date
FROM misses
WHERE code IS NOT NULL
GROUP BY ALL
