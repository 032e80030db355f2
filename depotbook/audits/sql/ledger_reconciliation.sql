WITH remaining AS (
    SELECT *, EXISTS (SELECT 1 FROM week_calendar k
                      WHERE k.txn_date IS NOT DISTINCT FROM i.txn_date) AS on_calendar
    FROM {{valid_invoices}} i
),
reported AS (SELECT * FROM {{sales_reports}} WHERE report = 'served_invoice_report'),
entries AS (
    SELECT report_date, 'raw' AS stage, 1 AS lines, amount FROM invoice_lines
    UNION ALL SELECT report_date, 'tax', 1, amount
              FROM invoice_lines WHERE item_type = 'ITM_SALES_TAX'
    UNION ALL SELECT report_date, 'listed', 1, amount FROM {{goods_lines}} WHERE listed
    UNION ALL SELECT report_date, 'off_calendar', 1, amount FROM remaining WHERE NOT on_calendar
    UNION ALL SELECT report_date, 'multiplied', -1, -amount FROM remaining WHERE on_calendar
    UNION ALL SELECT report_date, unnest(['multiplied', 'reported']), 1, value FROM reported
    UNION ALL SELECT report_date,
                     unnest(['tax', 'listed', 'off_calendar', 'multiplied', 'reported']), 0, 0
              FROM (SELECT DISTINCT report_date FROM invoice_lines)
)
SELECT report_date, stage, sum(lines)::BIGINT AS lines, coalesce(sum(amount), 0)::DOUBLE AS amount
FROM entries
GROUP BY ALL
