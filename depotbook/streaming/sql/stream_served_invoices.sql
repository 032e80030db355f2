SELECT * FROM {{served_invoice_report}}
