SELECT * FROM sku_categories WHERE regexp_matches(category, '[^\t-\r\x{85}\pZ]')
