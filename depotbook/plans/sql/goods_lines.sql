-- The invoice lines that are not tax lines, and whether each is listed as wrong.
SELECT i.*,
       EXISTS (SELECT 1 FROM wrong_lines w
               WHERE w.report_month = date_trunc('month', i.report_date)
                 AND w.invoice_key = i.invoice_no || '_' || i.sku) AS listed
FROM invoice_lines i
WHERE item_type IS DISTINCT FROM 'ITM_SALES_TAX'
