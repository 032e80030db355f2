SELECT customer_code, policy, created_date, customer_name, rep_id, status,
       count(*) OVER (PARTITION BY customer_code, policy) AS versions
FROM (SELECT *, unnest(['raw_first', 'earliest', 'latest']) AS policy FROM {{dated_accounts}})
WHERE customer_code IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY customer_code, policy
    ORDER BY CASE policy WHEN 'earliest' THEN created_on END NULLS LAST,
             CASE policy WHEN 'latest' THEN created_on END DESC NULLS LAST,
             created_date, customer_name, rep_id, status)
