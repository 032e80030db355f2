WITH facts AS {{corrected_facts}},
categories AS (SELECT * FROM sku_categories),
case_prices AS {{standard_price_list}}
SELECT * EXCLUDE (document_customer_name) FROM {{described_facts}}
