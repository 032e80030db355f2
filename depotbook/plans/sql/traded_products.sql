SELECT sku, coalesce(sku_name, '') AS sku_name, source
FROM (
    SELECT sku, sku_name, 'invoice' AS source, 1 AS preference,
           row_number() OVER (ORDER BY report_date, row_id) AS place
    FROM {{clean_invoice_lines}}
    UNION ALL
    SELECT sku, sku_name, 'return', 2,
           row_number() OVER (ORDER BY report_date, txn_date, customer_code, sku_name)
    FROM {{return_totals}}
    UNION ALL
    SELECT sku, sku_name, 'order', 3, row_number() OVER (ORDER BY report_date, row_id)
    FROM {{clean_order_lines}}
)
WHERE sku IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sku ORDER BY preference, place) = 1
