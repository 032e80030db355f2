-- The facts of all three sales reports without corrections. Reads `usable_returns` from the
-- statement that uses it.
SELECT *, sku AS shown_sku
FROM (
    SELECT unnest(['net_invoiced_report', 'served_invoice_report']) AS report, report_date,
           txn_date, customer_code, document_customer_name, sku, sku_name,
           coalesce(amount, 0)::DECIMAL(38, 6) AS value, 0 AS good_returns, 0 AS bad_returns
    FROM {{goods_lines}}
    UNION ALL
    SELECT 'net_invoiced_report', report_date, txn_date, customer_code, document_customer_name,
           sku, sku_name, -sum(CASE WHEN stock IN ('FG', 'BO') THEN value ELSE 0 END),
           sum(CASE stock WHEN 'FG' THEN value ELSE 0 END),
           sum(CASE stock WHEN 'BO' THEN value ELSE 0 END)
    FROM usable_returns
    WHERE stock IS NOT NULL AND txn_date IS NOT NULL AND customer_code IS NOT NULL
      AND sku IS NOT NULL AND sku_name IS NOT NULL
    GROUP BY report_date, txn_date, customer_code, document_customer_name, sku, sku_name
    UNION ALL
    SELECT 'sales_order_report', report_date, txn_date, customer_code, document_customer_name,
           sku, sku_name, value, 0, 0
    FROM {{invoiced_orders}}
)
