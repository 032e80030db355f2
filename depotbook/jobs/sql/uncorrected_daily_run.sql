WITH usable_returns AS (
    SELECT * REPLACE (NULL::VARCHAR AS document_customer_name) FROM {{graded_returns}}
),
facts AS {{uncorrected_facts}},
categories AS (SELECT * FROM sku_categories),
case_prices AS {{standard_price_list}},
expected AS (
    SELECT unnest(['net_invoiced_report', 'served_invoice_report', 'sales_order_report']) AS report,
           report_date
    FROM {{report_dates}}
)
SELECT e.report, e.report_date, count(p.report) AS row_count,
       coalesce(sum(p.value), 0)::DOUBLE AS total, coalesce(sum(p.volume), 0) AS volume
FROM expected e LEFT JOIN {{described_facts}} p USING (report, report_date)
GROUP BY ALL
UNION ALL
SELECT 'standard_price_list', NULL, count(*), coalesce(sum(case_price), 0), NULL FROM case_prices
UNION ALL
SELECT 'van_price_list', NULL, count(*), coalesce(sum(case_price), 0), NULL FROM {{van_price_list}}
