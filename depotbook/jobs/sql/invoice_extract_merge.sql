SELECT row_id, report_date,
       if(invoice_no IS NULL, report_date, min(report_date) OVER invoice) AS first_report_date,
       invoice_no, txn_date, customer_code, sku, item_type, quantity, amount
FROM invoice_lines
WINDOW invoice AS (PARTITION BY invoice_no)
QUALIFY invoice_no IS NULL OR report_date = max(report_date) OVER invoice
