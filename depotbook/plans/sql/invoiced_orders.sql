-- The invoiced order lines, with the smallest wrong invoice that billed each on the same day.
SELECT o.*, coalesce(amount, 0)::DECIMAL(30, 4) * 1.12 AS value,
       (SELECT min(i.invoice_no) FROM {{goods_lines}} i
        WHERE i.listed AND i.report_date = o.report_date
          AND i.order_no || '_' || i.sku = o.order_no || '_' || o.sku) AS wrong_invoice_no
FROM order_lines o
WHERE status = 'Invoiced'
