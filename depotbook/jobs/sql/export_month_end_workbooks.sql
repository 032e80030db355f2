WITH months AS (
    SELECT DISTINCT date_trunc('month', report_date)::DATE AS report_month
    FROM (SELECT report_date FROM invoice_lines UNION SELECT report_date FROM return_lines)
),
lists AS (
    SELECT 'month_end_standard_prices', 'M0 Pricelist.xlsx', count(*), sum(case_price)
    FROM {{standard_price_list}}
    UNION ALL
    SELECT 'month_end_van_prices', 'M2 Pricelist.xlsx', count(*), sum(case_price)
    FROM {{van_price_list}}
),
exported AS (
    SELECT report_month, 'month_end_ledger' AS report, 'Net_Invoiced.xlsx' AS file_name,
           count(distributor) AS row_count, sum(net_value) AS total
    FROM months LEFT JOIN {{month_end_run}} USING (report_month)
    GROUP BY report_month
    UNION ALL
    SELECT * FROM months, lists
)
-- Holds while no month outgrows one sheet.
SELECT report, report_month AS report_date,
       strftime(report_month, '%Y/%m.%B/Partial/Exports') AS folder,
       file_name, row_count, coalesce(total, 0) AS total
FROM exported
