WITH accepted AS (
    SELECT w.sku, w.sku_name, arg_min(t.category, t.entry_id) AS category
    FROM {{missing_category_worklist}} w JOIN {{typed_categories}} t ON t.sku = w.sku
    GROUP BY ALL
)
SELECT coalesce(c.sku, a.sku) AS sku, if(a.sku IS NULL, c.sku_name, a.sku_name) AS sku_name,
       if(a.sku IS NULL, c.category, a.category) AS category, c.remarks,
       CASE WHEN a.sku IS NULL THEN 'kept' WHEN c.sku IS NULL THEN 'inserted' ELSE 'updated' END
           AS action
FROM sku_categories c FULL JOIN accepted a ON a.sku = c.sku
