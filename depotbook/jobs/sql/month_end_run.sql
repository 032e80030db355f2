WITH usable_returns AS (
    SELECT * REPLACE (date_trunc('month', report_date)::DATE AS report_date,
                      NULL::VARCHAR AS document_customer_name)
    FROM {{graded_returns}}
),
facts AS {{uncorrected_facts}},
categories AS (SELECT * FROM sku_categories),
case_prices AS {{standard_price_list}}
SELECT date_trunc('month', report_date)::DATE AS report_month, distributor, txn_date, week, branch,
       rep_id, rep_name, key_account, customer_code, customer_name, category, sku, sku_name, volume,
       value::DOUBLE AS net_value, good_returns::DOUBLE AS good_returns,
       bad_returns::DOUBLE AS bad_returns, party_class, district, city, province, supervisor,
       channel
FROM {{described_facts}}
WHERE report = 'net_invoiced_report'
