WITH sums AS (
    SELECT date_trunc('month', txn_date)::DATE AS month, customer_code,
           coalesce(sum(sold), 0)::DECIMAL(38, 6) AS sales,
           (coalesce(sum(returned), 0) * 1.12)::DECIMAL(38, 6) AS credits
    FROM (SELECT txn_date, customer_code, amount AS sold FROM {{goods_lines}}
          UNION ALL BY NAME
          SELECT txn_date, customer_code, amount AS returned FROM return_lines)
    WHERE txn_date IS NOT NULL AND customer_code IS NOT NULL
    GROUP BY ALL
),
texts AS (
    SELECT month, customer_code,
           list_transform([sales, credits, sales - credits], lambda x:
               CASE WHEN x = 0 THEN '-'
                    ELSE format(if(x < 0, '({:,}.{:02d})', '{:,}.{:02d}'),
                                (round(abs(x), 2) * 100)::BIGINT // 100,
                                (round(abs(x), 2) * 100)::BIGINT % 100) END) AS shown
    FROM sums
)
SELECT month, customer_code, shown[1] AS sales_text, shown[2] AS returns_text, shown[3] AS net_text
FROM texts
