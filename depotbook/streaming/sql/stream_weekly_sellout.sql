SELECT date_trunc('week', txn_date)::DATE AS week_start, sku, uom,
       coalesce(sum(quantity) FILTER (NOT is_return), 0)::DOUBLE AS sold,
       coalesce(sum(-quantity) FILTER (is_return), 0)::DOUBLE AS returned,
       coalesce(sum(quantity), 0)::DOUBLE AS net, count(*) AS lines
FROM {{stock_movements}}
WHERE txn_date IS NOT NULL
GROUP BY ALL
