SELECT report_month, count(*) AS row_count, count(logged_date) AS recorded,
       count(invoice_key) AS invoice_keys, count(return_key) AS return_keys,
       count(DISTINCT invoice_key) AS distinct_invoice_keys,
       count(DISTINCT return_key) AS distinct_return_keys
FROM wrong_lines
GROUP BY report_month
