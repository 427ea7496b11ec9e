WITH usual AS (
    SELECT product_id, currency, list_sort(list(product_price))[(count(*) + 1) // 2] AS usual_price
    FROM txn_history
    WHERE product_price > 0 AND isfinite(product_price)
    GROUP BY ALL
    HAVING count(*) >= 3
)
SELECT msg_partition, msg_offset, transaction_id, product_id, product_price, usual_price,
       CASE WHEN product_price > 3 * usual_price THEN 'high'
            WHEN 3 * product_price < usual_price THEN 'low' END AS finding
FROM decoded JOIN usual USING (product_id, currency)
WHERE finding IS NOT NULL
