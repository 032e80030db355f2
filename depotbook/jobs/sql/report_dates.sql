SELECT report_date FROM invoice_lines
UNION SELECT report_date FROM return_lines
UNION SELECT report_date FROM order_lines
