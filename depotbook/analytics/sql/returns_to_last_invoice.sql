SELECT r.row_id, r.customer_code, r.sku, r.txn_date, i.row_id AS invoice_row_id, i.invoice_no,
       i.txn_date AS invoice_date, (r.txn_date - i.txn_date)::INTEGER AS days_since
FROM return_lines r
LEFT JOIN {{goods_lines}} i
       ON i.customer_code = r.customer_code AND i.txn_date <= r.txn_date
      AND replace(i.sku, '_old', '') = replace(r.sku, '_old', '')
QUALIFY row_number() OVER (PARTITION BY r.row_id ORDER BY i.txn_date DESC, i.row_id DESC) = 1
