WITH lines AS (
    SELECT 'invoice' AS kind, report_date, txn_date, sku, NULL AS facility FROM invoice_lines
    UNION ALL SELECT 'return', report_date, txn_date, sku, facility FROM return_lines
    UNION ALL SELECT 'order', report_date, txn_date, sku, NULL FROM order_lines
),
days AS (
    SELECT unnest(generate_series(min(report_date), max(report_date), INTERVAL 1 DAY))::DATE AS day
    FROM lines
)
SELECT day AS report_date, strftime(day, '%Y/%m.%B/%-m.%-d.%y') AS folder,
       strftime(day, '%B %-d, %Y') AS label,
       count(*) FILTER (kind = 'invoice') AS invoice_rows,
       count(*) FILTER (kind = 'return') AS return_rows,
       count(*) FILTER (kind = 'order') AS order_rows,
       count(*) FILTER (contains(facility, 'Virtual')) > 0 AS any_virtual,
       count(*) FILTER (contains(sku, '_old')) > 0 AS any_retired,
       count(*) FILTER (txn_date < day - 7) > 0 AS any_late,
       count(kind) FILTER (txn_date IS NULL OR txn_date > day) > 0 AS any_misdated
FROM days LEFT JOIN lines ON lines.report_date = day
GROUP BY day
