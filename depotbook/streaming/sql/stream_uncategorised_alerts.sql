SELECT sku, first(coalesce(sku_name, '') ORDER BY report_date, row_id) AS sku_name,
       min(report_date) AS first_report_date, count(*) AS lines,
       coalesce(sum(amount), 0)::DOUBLE AS amount
FROM {{goods_lines}} ANTI JOIN {{filled_categories}} USING (sku)
WHERE sku IS NOT NULL
GROUP BY sku
