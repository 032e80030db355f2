SELECT channel IS NOT DISTINCT FROM 'VAN(EXTRUCK)' AS van, sku, uom, min(price) AS price
FROM price_entries
WHERE customer_class IS DISTINCT FROM 'BEV Dealer' AND price > 0
GROUP BY ALL
