WITH standard AS (SELECT * FROM {{lowest_prices}} WHERE NOT van),
converted AS (
    SELECT date_trunc('month', m.txn_date)::DATE AS month, m.sku,
           m.quantity::DOUBLE * if(m.uom = 'Case', 1, own.price / whole.price) AS in_cases
    FROM {{stock_movements}} m
    LEFT JOIN standard own ON own.sku = m.sku AND own.uom = m.uom
    LEFT JOIN standard whole ON whole.sku = m.sku AND whole.uom = 'Case'
    WHERE m.txn_date IS NOT NULL AND m.quantity IS NOT NULL AND m.sku IS NOT NULL
)
SELECT month, sku, coalesce(sum(in_cases), 0) AS cases,
       count(*) - count(in_cases) AS unconverted_lines
FROM converted
GROUP BY month, sku
