WITH typed AS (
    SELECT sku, arg_min(category, entry_id) AS category, min(entry_id) AS entry_id
    FROM {{typed_categories}} ANTI JOIN {{known_categories}} USING (sku)
    GROUP BY sku
)
SELECT sku, coalesce(k.category, t.category) AS category, t.entry_id
FROM (SELECT sku FROM sku_categories UNION SELECT sku FROM typed)
LEFT JOIN {{known_categories}} k USING (sku)
LEFT JOIN typed t USING (sku)
WHERE sku IS NOT NULL
