SELECT DISTINCT customer_code, city, district,
       regexp_replace(lower(customer_name), '[^\pL\p{Nd}]', '', 'g') AS plain
FROM customer_accounts
WHERE customer_code IS NOT NULL
