SELECT report_date, strftime(report_date, '%Y/%m.%B/%-m.%-d.%y/Exports') AS folder,
       strftime(report_date, 'Demo Net Invoiced_%B %-d, %Y.xlsx') AS file_name,
       ceil(count(*) / 1048573)::INTEGER AS file_count, count(*) AS row_count,
       sum(volume) AS volume, sum(value)::DOUBLE AS net_value,
       sum(good_returns)::DOUBLE AS good_returns, sum(bad_returns)::DOUBLE AS bad_returns
FROM {{sales_reports}}
WHERE report = 'net_invoiced_report'
GROUP BY report_date
