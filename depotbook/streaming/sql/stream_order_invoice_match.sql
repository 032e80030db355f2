SELECT o.row_id AS order_row_id, i.row_id AS invoice_row_id, o.order_no, o.sku,
       o.txn_date AS order_date, i.invoice_no, (i.txn_date - o.txn_date)::INTEGER AS days_to_invoice
FROM order_lines o
LEFT JOIN {{goods_lines}} i
       ON i.order_no = o.order_no AND i.sku = o.sku
      AND i.txn_date BETWEEN o.txn_date AND o.txn_date + 7
WHERE o.status = 'Invoiced' AND o.order_no IS NOT NULL AND o.sku IS NOT NULL
  AND o.txn_date IS NOT NULL
