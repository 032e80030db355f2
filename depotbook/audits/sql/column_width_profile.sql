-- The join to one row keeps the columns of an empty extract in the result.
WITH extracts AS (
    SELECT 'invoice_lines' AS table_name, *
    FROM (SELECT COLUMNS(* EXCLUDE (row_id, one))::VARCHAR
          FROM (SELECT 1 AS one) LEFT JOIN invoice_lines ON true)
         UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'return_lines', *
    FROM (SELECT COLUMNS(* EXCLUDE (row_id, one))::VARCHAR
          FROM (SELECT 1 AS one) LEFT JOIN return_lines ON true)
         UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'order_lines', *
    FROM (SELECT COLUMNS(* EXCLUDE (row_id, one))::VARCHAR
          FROM (SELECT 1 AS one) LEFT JOIN order_lines ON true)
         UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
),
shown AS (
    SELECT table_name, column_name,
           if(column_name IN ('quantity', 'amount'),
              nullif(regexp_replace(text, '\.?0*$', ''), '0'), nullif(text, '')) AS text
    FROM extracts
)
SELECT table_name, column_name, count(text) AS measured,
       (coalesce(max(length(text)), 0) + 2)::INTEGER AS width
FROM shown
GROUP BY ALL
