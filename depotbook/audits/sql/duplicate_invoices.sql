WITH contents AS (
    SELECT invoice_no, customer_code, txn_date, sku, uom, quantity, amount,
           bool_or(listed) AS listed
    FROM {{goods_lines}}
    WHERE invoice_no IS NOT NULL AND customer_code IS NOT NULL AND txn_date IS NOT NULL
    GROUP BY ALL
),
invoices AS (
    SELECT invoice_no, customer_code, txn_date,
           list_sort(list(struct_pack(sku, uom, quantity, amount))) AS content,
           count(*) AS line_count, coalesce(sum(amount), 0)::DOUBLE AS amount,
           bool_or(listed) AS logged
    FROM contents
    GROUP BY invoice_no, customer_code, txn_date
)
SELECT invoice_no, customer_code, txn_date,
       min(invoice_no) OVER (PARTITION BY customer_code, txn_date, content) AS original_no,
       line_count, amount, logged
FROM invoices
QUALIFY invoice_no <> original_no
