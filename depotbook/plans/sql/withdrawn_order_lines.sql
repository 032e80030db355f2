SELECT row_id, report_date, txn_date, customer_code, sku, sku_name, order_no, wrong_invoice_no,
       value::DOUBLE AS value
FROM {{invoiced_orders}}
WHERE wrong_invoice_no IS NOT NULL
