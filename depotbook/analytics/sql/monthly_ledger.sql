SELECT *, date_trunc('month', txn_date)::DATE AS month
FROM {{sales_reports}}
WHERE report = 'net_invoiced_report'
