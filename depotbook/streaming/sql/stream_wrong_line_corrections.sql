SELECT date_trunc('month', report_date)::DATE AS report_month, employee_id,
       count(*) FILTER (NOT listed) AS kept_lines,
       coalesce(sum(amount) FILTER (NOT listed), 0)::DOUBLE AS kept_amount,
       count(*) FILTER (listed) AS removed_lines,
       coalesce(sum(amount) FILTER (listed), 0)::DOUBLE AS removed_amount
FROM {{goods_lines}}
GROUP BY ALL
