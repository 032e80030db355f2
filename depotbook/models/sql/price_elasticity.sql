WITH logs AS (
    SELECT category, sku, uom, ln(amount / quantity) AS x, ln(quantity) AS y
    FROM {{valid_invoices}} JOIN {{known_categories}} USING (sku)
    WHERE quantity > 0 AND amount > 0 AND uom IS NOT NULL
),
centred AS (
    SELECT category, x - avg(x) OVER product AS dx, y - avg(y) OVER product AS dy
    FROM logs
    WINDOW product AS (PARTITION BY sku, uom)
)
SELECT category, count(*) AS lines,
       CASE WHEN sum(dx * dx) >= 0.0001 THEN sum(dx * dy) / sum(dx * dx) END AS elasticity
FROM centred
GROUP BY category
