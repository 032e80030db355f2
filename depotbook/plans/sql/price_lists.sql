SELECT channel IS NOT DISTINCT FROM 'VAN(EXTRUCK)' AS van, sku, sku_name,
       (coalesce(sum(price) FILTER (uom = 'Case'), 0) * 1.12)::DOUBLE AS case_price,
       (coalesce(sum(price) FILTER (uom = 'Subcase'), 0) * 1.12)::DOUBLE AS subcase_price,
       (coalesce(sum(price) FILTER (uom = 'Piece'), 0) * 1.12)::DOUBLE AS piece_price
FROM price_entries
WHERE customer_class IS DISTINCT FROM 'BEV Dealer'
  AND sku IS NOT NULL AND sku_name IS NOT NULL AND uom IS NOT NULL
GROUP BY ALL
