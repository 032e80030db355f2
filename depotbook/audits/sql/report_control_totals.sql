SELECT n.report, count(r.report) AS row_count, coalesce(sum(volume), 0) AS volume,
       coalesce(sum(value), 0)::DOUBLE AS value,
       if(n.report = 'net_invoiced_report', coalesce(sum(good_returns), 0)::DOUBLE, NULL)
           AS good_returns,
       if(n.report = 'net_invoiced_report', coalesce(sum(bad_returns), 0)::DOUBLE, NULL)
           AS bad_returns
FROM (VALUES ('net_invoiced_report'), ('served_invoice_report'), ('sales_order_report')) n(report)
LEFT JOIN {{sales_reports}} r ON r.report = n.report
GROUP BY n.report
