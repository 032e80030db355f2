SELECT DISTINCT * EXCLUDE (row_id, report_date) FROM invoice_lines
