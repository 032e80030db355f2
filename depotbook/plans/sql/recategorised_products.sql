SELECT p.*, b.category AS category_before,
       (SELECT min(a.category) FROM {{category_refresh}} a
        WHERE a.sku = p.sku AND regexp_matches(a.category, '[^\t-\r\x{85}\pZ]')) AS category_after
FROM {{traded_products}} p
LEFT JOIN {{known_categories}} b ON b.sku = p.sku
