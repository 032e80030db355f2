WITH keys AS (
    SELECT report_month, kind, line_key, count(*) AS entries
    FROM (SELECT report_month, unnest(['invoice', 'return']) AS kind,
                 unnest([invoice_key, return_key]) AS line_key FROM wrong_lines)
    WHERE line_key IS NOT NULL
    GROUP BY ALL
),
lines AS (
    SELECT 'invoice' AS kind, invoice_no || '_' || sku AS line_key,
           date_trunc('month', report_date) AS month, amount
    FROM {{goods_lines}}
    UNION ALL
    SELECT 'return', return_no || '_' || sku, date_trunc('month', report_date), amount
    FROM return_lines
)
SELECT report_month, kind, line_key, entries,
       count(*) FILTER (month = report_month) AS removed_lines,
       coalesce(sum(amount) FILTER (month = report_month), 0)::DOUBLE AS removed_amount,
       count(*) FILTER (month <> report_month) AS other_month_lines,
       CASE WHEN removed_lines > 0 THEN 'applied'
            WHEN other_month_lines > 0 THEN 'other_month' ELSE 'unmatched' END AS outcome
FROM keys LEFT JOIN lines USING (kind, line_key)
GROUP BY report_month, kind, line_key, entries
