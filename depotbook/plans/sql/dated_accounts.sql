SELECT *,
       CASE WHEN regexp_full_match(created_date, '\d{1,2}/\d{1,2}/\d{4}')
             AND created_date NOT LIKE '%/0000'
            THEN try_strptime(created_date, '%m/%d/%Y')::DATE END AS created_on
FROM customer_accounts
