SELECT (5 - bit_count(grouping(month, week, branch, supervisor, rep_id)))::INTEGER AS level,
       month, week, branch, supervisor, rep_id, count(*) AS lines, sum(volume) AS volume,
       sum(value)::DOUBLE AS net_value, sum(good_returns)::DOUBLE AS good_returns,
       sum(bad_returns)::DOUBLE AS bad_returns
FROM {{monthly_ledger}}
GROUP BY ROLLUP (month, week, branch, supervisor, rep_id)
HAVING count(*) > 0
