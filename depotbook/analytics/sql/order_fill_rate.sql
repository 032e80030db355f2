WITH latest AS (
    SELECT * FROM order_lines WHERE order_no IS NOT NULL AND sku IS NOT NULL
    QUALIFY report_date = max(report_date) OVER (PARTITION BY order_no)
),
wanted AS (
    SELECT order_no, sku, coalesce(sum(amount), 0) * 1.12 AS ordered
    FROM latest WHERE status IS DISTINCT FROM 'Cancelled' GROUP BY ALL
),
billed AS (
    SELECT order_no, sku, sum(amount) AS served
    FROM {{valid_invoices}} WHERE order_no IS NOT NULL AND sku IS NOT NULL GROUP BY ALL
)
SELECT order_no, sku, coalesce(ordered, 0)::DOUBLE AS ordered_value,
       coalesce(served, 0)::DOUBLE AS served_value,
       served_value / nullif(ordered_value, 0) AS fill_rate,
       CASE WHEN ordered IS NULL THEN 'unordered'
            WHEN served IS NULL THEN 'unserved'
            WHEN served * 100 < ordered * 99 THEN 'short'
            WHEN served * 100 > ordered * 101 THEN 'over' ELSE 'full' END AS outcome
FROM wanted FULL JOIN billed USING (order_no, sku)
