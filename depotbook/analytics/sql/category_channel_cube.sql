SELECT month, category, channel, province, grouping(category) = 1 AS all_categories,
       grouping(channel) = 1 AS all_channels, grouping(province) = 1 AS all_provinces,
       sum(value)::DOUBLE AS net_value,
       count(DISTINCT customer_code) FILTER (value > 0) AS buying_customers
FROM {{monthly_ledger}}
GROUP BY month, CUBE (category, channel, province)
