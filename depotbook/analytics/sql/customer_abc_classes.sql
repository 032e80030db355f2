WITH customers AS (
    SELECT customer_code, sum(amount) AS amount FROM {{valid_invoices}}
    WHERE customer_code IS NOT NULL GROUP BY ALL HAVING sum(amount) > 0
),
ranked AS (
    SELECT *, row_number() OVER ranking AS position, sum(amount) OVER ranking AS running,
           sum(amount) OVER () AS everything
    FROM customers
    WINDOW ranking AS (ORDER BY amount DESC, customer_code)
)
SELECT customer_code, amount::DOUBLE AS sales, position, running / everything AS cumulative_share,
       CASE WHEN (running - amount) * 100 < everything * 80 THEN 'A'
            WHEN (running - amount) * 100 < everything * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
