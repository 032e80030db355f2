SELECT category, row_number() OVER (ORDER BY category) AS position,
       NOT bool_or(in_table) AS is_new, count(*) FILTER (in_table) AS table_rows
FROM (SELECT category, true AS in_table FROM {{filled_categories}}
      UNION ALL
      SELECT category, false FROM {{typed_categories}})
GROUP BY category
