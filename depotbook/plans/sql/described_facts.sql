-- Reads `facts`, `categories` and `case_prices` from the statement that uses it.
SELECT f.report, f.report_date, 'Demo Distributor' AS distributor, f.txn_date, k.week, c.branch,
       c.rep_id, c.rep_name, c.key_account, f.customer_code, c.customer_name, g.category,
       f.shown_sku AS sku, f.sku_name,
       CASE WHEN p.case_price <> 0 THEN f.value::DOUBLE / p.case_price ELSE 0 END AS volume,
       f.value, f.good_returns, f.bad_returns, c.party_class, c.district, c.city, c.province,
       s.cell_b AS supervisor, c.channel, f.document_customer_name
FROM facts f
LEFT JOIN customer_accounts c ON c.customer_code IS NOT DISTINCT FROM f.customer_code
LEFT JOIN categories g ON g.sku IS NOT DISTINCT FROM f.sku
LEFT JOIN (SELECT * FROM lookup_rows WHERE sheet = 'field_supervisors' AND row_no >= 2) s
       ON s.cell_a IS NOT DISTINCT FROM c.rep_id
JOIN week_calendar k ON k.txn_date IS NOT DISTINCT FROM f.txn_date
LEFT JOIN case_prices p ON p.sku IS NOT DISTINCT FROM f.shown_sku
