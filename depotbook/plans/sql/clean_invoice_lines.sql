SELECT row_id, report_date, txn_date, customer_code, sku, sku_name, amount::DOUBLE AS amount
FROM {{valid_invoices}}
