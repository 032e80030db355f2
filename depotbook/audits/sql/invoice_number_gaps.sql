WITH numbers AS (
    SELECT regexp_replace(invoice_no, '-[0-9]+$', '') AS series,
           regexp_extract(invoice_no, '[0-9]+$')::BIGINT AS number, min(txn_date) AS day
    FROM invoice_lines
    WHERE regexp_matches(invoice_no, '-[0-9]{1,18}$')
    GROUP BY ALL
)
SELECT series, number + 1 AS first_missing, lead(number) OVER in_order - 1 AS last_missing,
       lead(number) OVER in_order - number - 1 AS missing, day AS previous_date,
       lead(day) OVER in_order AS next_date
FROM numbers
WINDOW in_order AS (PARTITION BY series ORDER BY number)
QUALIFY missing > 0
