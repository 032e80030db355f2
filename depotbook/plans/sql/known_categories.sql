SELECT sku, min(category) AS category FROM {{filled_categories}} WHERE sku IS NOT NULL GROUP BY sku
