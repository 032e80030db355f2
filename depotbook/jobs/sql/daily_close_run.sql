WITH facts AS {{corrected_facts}},
categories AS {{category_refresh}},
case_prices AS {{standard_price_list}},
published AS (
    SELECT report, report_date, value FROM {{described_facts}}
    UNION ALL
    SELECT 'net_sellout_report', report_date, quantity
    FROM {{stock_movements}} WHERE contains(sku, 'KNE')
),
expected AS (
    SELECT unnest(['net_invoiced_report', 'served_invoice_report', 'sales_order_report',
                   'net_sellout_report']) AS report, report_date
    FROM {{report_dates}}
)
SELECT e.report, e.report_date, count(p.report) AS row_count,
       coalesce(sum(p.value), 0)::DOUBLE AS total
FROM expected e LEFT JOIN published p USING (report, report_date)
GROUP BY ALL
UNION ALL
SELECT 'customer_master_list', NULL, count(*), coalesce(sum(freq_count), 0)
FROM {{customer_master_list}}
UNION ALL
SELECT 'standard_price_list', NULL, count(*), coalesce(sum(case_price), 0) FROM case_prices
UNION ALL
SELECT 'van_price_list', NULL, count(*), coalesce(sum(case_price), 0) FROM {{van_price_list}}
