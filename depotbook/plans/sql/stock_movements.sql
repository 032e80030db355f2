SELECT report_date, invoice_no AS document_no, txn_date, employee_id, customer_code,
       document_customer_name, item_code AS sku, sku_name, uom, quantity, false AS is_return
FROM invoice_lines WHERE item_type IS DISTINCT FROM 'ITM_SALES_TAX'
UNION ALL
SELECT report_date, return_no, txn_date, employee_id, customer_code,
       document_customer_name, sku, sku_name, uom, -abs(quantity), true
FROM return_lines WHERE return_type IS DISTINCT FROM 'CUSTOMER_RETURN'
