SELECT entry_id, sku,
       regexp_replace(category, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS category
FROM category_assignments
WHERE regexp_matches(category, '[^\t-\r\x{85}\pZ]')
