WITH keyed AS (
    SELECT 'customer_accounts' AS lookup, customer_code AS key_value, t::VARCHAR AS whole
    FROM customer_accounts t
    UNION ALL SELECT 'sku_categories', sku, t::VARCHAR FROM sku_categories t
    UNION ALL SELECT 'week_calendar', txn_date::VARCHAR, t::VARCHAR FROM week_calendar t
    UNION ALL SELECT 'field_supervisors', cell_a, [cell_b]::VARCHAR
              FROM lookup_rows WHERE sheet = 'field_supervisors' AND row_no >= 2
    UNION ALL SELECT 'case_prices', sku, sku_name FROM {{standard_price_list}}
)
SELECT lookup, key_value, count(*) AS row_count, count(DISTINCT whole) AS variants
FROM keyed
GROUP BY ALL
HAVING count(*) > 1
