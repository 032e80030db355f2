WITH lines AS (
    SELECT *, date_trunc('month', txn_date)::DATE AS month,
           EXISTS (SELECT 1 FROM customer_accounts c
                   WHERE c.customer_code = i.customer_code AND c.rep_id = i.employee_id) AS assigned
    FROM {{valid_invoices}} i
    WHERE txn_date IS NOT NULL AND employee_id IS NOT NULL
)
SELECT month, employee_id, sum(amount)::DOUBLE AS sales, count(DISTINCT invoice_no) AS invoices,
       count(DISTINCT customer_code) AS customers,
       count(DISTINCT (invoice_no, sku)) FILTER (invoice_no IS NOT NULL AND sku IS NOT NULL)
           / nullif(count(DISTINCT invoice_no), 0) AS products_per_invoice,
       coalesce(sum(amount) FILTER (NOT assigned), 0)::DOUBLE AS outside_sales,
       (rank() OVER (PARTITION BY month ORDER BY sum(amount) DESC))::INTEGER AS sales_rank
FROM lines
GROUP BY month, employee_id
