WITH days AS (
    SELECT customer_code, txn_date, count(*) AS lines, sum(amount) AS amount,
           txn_date - lag(txn_date) OVER (PARTITION BY customer_code ORDER BY txn_date) AS pause
    FROM {{goods_lines}}
    WHERE customer_code IS NOT NULL AND txn_date IS NOT NULL
    GROUP BY customer_code, txn_date
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 14) OVER (PARTITION BY customer_code ORDER BY txn_date)
                  AS spell
    FROM days
)
SELECT customer_code, min(txn_date) AS first_date, max(txn_date) AS last_date,
       count(*) AS buying_days, sum(lines)::BIGINT AS lines,
       coalesce(sum(amount), 0)::DOUBLE AS amount
FROM numbered
GROUP BY customer_code, spell
