WITH visits AS (
    SELECT DISTINCT employee_id, customer_code, txn_date FROM invoice_lines
    WHERE employee_id IS NOT NULL AND customer_code IS NOT NULL AND txn_date IS NOT NULL
),
routes AS (
    SELECT customer_code, string_split(route_code, '_') AS tokens
    FROM customer_routes WHERE route_code IS NOT NULL
),
graded AS (
    SELECT employee_id, customer_code, txn_date,
           max(CASE WHEN tokens IS NULL THEN 0
                    WHEN tokens[2] IS DISTINCT FROM upper(strftime(txn_date, '%a')) THEN 1
                    WHEN list_has_any(tokens[3:], ['WKLY', 'WK' || week]) THEN 3
                    ELSE 2 END) AS fit
    FROM visits LEFT JOIN routes USING (customer_code) LEFT JOIN week_calendar USING (txn_date)
    GROUP BY ALL
)
SELECT date_trunc('month', txn_date)::DATE AS month, employee_id, count(*) AS visits,
       count(*) FILTER (fit = 3) AS on_plan, count(*) FILTER (fit = 2) AS wrong_week,
       count(*) FILTER (fit = 1) AS wrong_day, count(*) FILTER (fit = 0) AS unrouted,
       on_plan / count(*) AS adherence
FROM graded
GROUP BY month, employee_id
