WITH purchases AS (
    SELECT customer_code, date_trunc('month', txn_date)::DATE AS month,
           min(month) OVER (PARTITION BY customer_code) AS cohort_month,
           max(month) OVER () AS latest
    FROM {{goods_lines}}
    WHERE amount > 0 AND customer_code IS NOT NULL AND txn_date <= report_date
),
followed AS (
    SELECT *, unnest(generate_series(0, datediff('month', cohort_month, latest)))::INTEGER
                  AS months_since
    FROM purchases
)
SELECT cohort_month, months_since, count(DISTINCT customer_code) AS cohort_size,
       count(DISTINCT customer_code) FILTER (datediff('month', cohort_month, month) = months_since)
           AS buyers,
       buyers / cohort_size AS retention
FROM followed
GROUP BY cohort_month, months_since
