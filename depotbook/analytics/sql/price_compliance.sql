WITH lines AS (
    SELECT *, EXISTS (SELECT 1 FROM customer_accounts c
                      WHERE c.customer_code = i.customer_code AND c.channel = 'VAN(EXTRUCK)') AS van
    FROM {{goods_lines}} i
    WHERE quantity > 0 AND amount IS NOT NULL
),
priced AS (
    SELECT l.*, p.price::DECIMAL(24, 4) * 1.12 AS listed_price, listed_price * quantity AS due
    FROM lines l
    JOIN {{lowest_prices}} p
      ON p.van = l.van AND p.sku = replace(l.sku, '_old', '') AND p.uom = l.uom
)
SELECT row_id, invoice_no, sku, if(van, 'van', 'standard') AS price_list,
       listed_price::DOUBLE AS list_price, due::DOUBLE AS expected, p.amount::DOUBLE AS amount,
       if(p.amount < due, 'under', 'over') AS direction
FROM priced p
WHERE p.amount < due * 0.70 OR p.amount > due * 1.05
