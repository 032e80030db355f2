SELECT report_date, count(*) AS lines_before, coalesce(sum(amount), 0)::DOUBLE AS amount_before,
       count(*) FILTER (NOT listed) AS lines_after,
       coalesce(sum(amount) FILTER (NOT listed), 0)::DOUBLE AS amount_after
FROM {{goods_lines}} i
WHERE NOT EXISTS (SELECT 1 FROM wrong_lines w
                  WHERE w.report_month = date_trunc('month', i.report_date)
                    AND w.invoice_key = i.invoice_no || '_' || i.sku
                    AND (w.logged_date IS NULL OR w.logged_date <= i.report_date))
GROUP BY report_date
HAVING bool_or(listed)
