WITH calls AS (
    SELECT DISTINCT r.customer_code, k.txn_date
    FROM (SELECT customer_code, string_split(route_code, '_') AS tokens FROM customer_routes) r
    JOIN week_calendar k
      ON tokens[2] = upper(strftime(k.txn_date, '%a'))
     AND list_has_any(tokens[3:], ['WKLY', 'WK' || k.week])
    WHERE k.txn_date BETWEEN DATE '2025-09-01' AND DATE '2026-03-28'
      AND r.customer_code IN (SELECT customer_code FROM customer_accounts
                              WHERE status = 'Active/Approved')
),
spelled AS (
    SELECT customer_code,
           string_agg(if(sold IS NULL, '-', '+'), '' ORDER BY txn_date) AS history
    FROM calls
    LEFT JOIN (SELECT DISTINCT customer_code, txn_date, true AS sold FROM invoice_lines)
        USING (customer_code, txn_date)
    GROUP BY customer_code
)
SELECT customer_code, length(history) AS planned_calls,
       length(replace(history, '-', '')) AS productive_calls,
       length(list_max(string_split(history, '+'))) AS longest_missed_run,
       length(string_split(history, '+')[-1]) AS current_missed_run
FROM spelled
