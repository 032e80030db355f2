WITH sightings AS (
    SELECT order_no, report_date, status FROM order_lines WHERE order_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_no, report_date ORDER BY row_id DESC) = 1
),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY order_no ORDER BY report_date)
            - row_number() OVER (PARTITION BY order_no, status ORDER BY report_date) AS island
    FROM sightings
),
periods AS (
    SELECT order_no, status, min(report_date) AS valid_from, count(*) AS extracts
    FROM islands GROUP BY order_no, status, island
)
SELECT order_no, valid_from, lead(valid_from) OVER history AS valid_to, status,
       lead(valid_from) OVER history IS NULL AS is_current, extracts
FROM periods
WINDOW history AS (PARTITION BY order_no ORDER BY valid_from)
