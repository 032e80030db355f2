SELECT row_id, report_date, txn_date, customer_code, sku, sku_name, value::DOUBLE AS value
FROM {{invoiced_orders}}
WHERE wrong_invoice_no IS NULL
