WITH active AS (
    SELECT DISTINCT branch, customer_code FROM customer_accounts
    WHERE status = 'Active/Approved' AND branch IS NOT NULL AND customer_code IS NOT NULL
),
filed AS (SELECT * FROM {{filled_categories}} WHERE sku IS NOT NULL),
purchases AS (
    SELECT date_trunc('month', txn_date)::DATE AS month, customer_code, sku
    FROM {{goods_lines}} WHERE amount > 0 AND txn_date IS NOT NULL
),
bought AS (
    SELECT month, branch, category, count(DISTINCT customer_code) AS customers
    FROM purchases JOIN filed USING (sku) JOIN active USING (customer_code)
    GROUP BY ALL
),
branch_months AS (
    SELECT branch, count(*) AS active_customers,
           unnest((SELECT list(DISTINCT month) FROM purchases)) AS month
    FROM active GROUP BY branch
)
SELECT month, branch, category, active_customers, coalesce(customers, 0) AS buyers,
       buyers / active_customers AS reach
FROM (SELECT *, unnest((SELECT list(DISTINCT category) FROM filed)) AS category FROM branch_months)
LEFT JOIN bought USING (month, branch, category)
