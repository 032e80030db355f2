SELECT *,
       CASE WHEN coverage_weeks LIKE '%WKLY%' THEN 'F4'
            WHEN coverage_weeks LIKE '%WK%' OR coverage_weeks LIKE '%&%' THEN 'F2'
            WHEN route_code IS NOT NULL THEN '' END AS freq
FROM (
    SELECT customer_code, route_code,
           regexp_extract(route_code, '^[^_]*_([^_]*)', 1) AS coverage_day,
           CASE weeks WHEN 'WK1_WK3' THEN 'W1&W3' WHEN 'WK2_WK4' THEN 'W2&W4' ELSE weeks END
               AS coverage_weeks
    FROM (SELECT *, regexp_extract(route_code, '(?s)^[^_]*_[^_]*_(.*)', 1) AS weeks
          FROM customer_routes)
)
