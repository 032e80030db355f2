WITH master AS (SELECT COLUMNS(* EXCLUDE (position))::VARCHAR FROM {{customer_master_list}}),
counts AS (SELECT count(nullif(COLUMNS(*), '')) AS "\0" FROM master)
SELECT column_name, filled, (SELECT count(*) FROM master) AS row_count
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME column_name VALUE filled)
