WITH usable_returns AS (
    SELECT * REPLACE (facility AS stock) FROM {{graded_returns}}
    WHERE document_customer_name IS NOT NULL
),
facts AS {{uncorrected_facts}},
categories AS (SELECT * FROM sku_categories),
case_prices AS (
    SELECT sku, arg_max(case_price, sku_name) AS case_price
    FROM {{standard_price_list}} GROUP BY sku
)
SELECT report, report_date, txn_date, week, branch, rep_id, rep_name, key_account, customer_code,
       document_customer_name AS customer_name, category, sku, sku_name, volume,
       value::DOUBLE AS value, good_returns::DOUBLE AS good_returns,
       bad_returns::DOUBLE AS bad_returns, supervisor, party_class
FROM {{described_facts}}
