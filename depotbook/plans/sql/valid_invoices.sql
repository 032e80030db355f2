SELECT * REPLACE (coalesce(amount, 0) AS amount) FROM {{goods_lines}} WHERE NOT listed
