WITH daily AS (
    SELECT employee_id, txn_date AS day, sum(amount) AS amount
    FROM {{valid_invoices}} WHERE txn_date IS NOT NULL GROUP BY ALL
),
days AS (
    SELECT employee_id, month,
           unnest(generate_series(month, last_day(month), INTERVAL 1 DAY))::DATE AS txn_date
    FROM (SELECT DISTINCT employee_id, date_trunc('month', day)::DATE AS month FROM daily)
)
SELECT d.employee_id, txn_date,
       coalesce(sum(amount) FILTER (day = txn_date), 0)::DOUBLE AS sales,
       coalesce(sum(amount) FILTER (day BETWEEN month AND txn_date), 0)::DOUBLE AS month_to_date,
       coalesce(sum(amount) FILTER (
           day BETWEEN month - INTERVAL 1 MONTH AND txn_date - INTERVAL 1 MONTH), 0)::DOUBLE
           AS previous_to_date
FROM days d JOIN daily s ON s.employee_id IS NOT DISTINCT FROM d.employee_id
GROUP BY d.employee_id, txn_date
