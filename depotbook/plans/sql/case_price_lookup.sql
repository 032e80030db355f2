SELECT c.sku, count(p.sku) AS names, coalesce(arg_max(p.case_price, p.sku_name), 0) AS case_price
FROM (SELECT DISTINCT sku FROM invoice_lines WHERE sku IS NOT NULL) c
LEFT JOIN {{standard_price_list}} p ON p.sku = c.sku
GROUP BY c.sku
