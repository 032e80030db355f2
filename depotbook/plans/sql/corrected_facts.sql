-- The facts of all three sales reports under the daily rules.
SELECT *, replace(sku, '_old', '') AS shown_sku, NULL::VARCHAR AS document_customer_name
FROM (
    SELECT unnest(['net_invoiced_report', 'served_invoice_report']) AS report, report_date,
           txn_date, customer_code, sku, sku_name, amount::DECIMAL(38, 6) AS value,
           0 AS good_returns, 0 AS bad_returns
    FROM {{valid_invoices}}
    UNION ALL
    SELECT 'net_invoiced_report', report_date, txn_date, customer_code, sku, sku_name,
           -(good_returns + bad_returns), good_returns, bad_returns
    FROM {{return_totals}}
    UNION ALL
    SELECT 'sales_order_report', report_date, txn_date, customer_code, sku, sku_name, value, 0, 0
    FROM {{invoiced_orders}} WHERE wrong_invoice_no IS NULL
)
