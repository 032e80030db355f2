-- Every return line with its stock kind, its value with VAT and whether it is listed as wrong.
SELECT r.*,
       nullif(regexp_extract(replace(facility, 'Virtual', 'FG'),
                             '(?:^|[^\pL\pN_])(FG|BO)(?:$|[^\pL\pN_])', 1), '') AS stock,
       coalesce(amount, 0)::DECIMAL(30, 4) * 1.12 AS value,
       EXISTS (SELECT 1 FROM wrong_lines w
               WHERE w.report_month = date_trunc('month', r.report_date)
                 AND w.return_key = r.return_no || '_' || r.sku) AS listed
FROM return_lines r
