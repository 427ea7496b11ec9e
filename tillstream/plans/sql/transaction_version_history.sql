WITH marked AS (
    SELECT *,
           struct_pack(product_id, product_name, product_category, product_price, product_quantity,
                       product_brand, total_amount, currency, customer_id, transaction_date,
                       payment_method) AS content,
           content IS DISTINCT FROM lag(content) OVER (
               PARTITION BY transaction_id ORDER BY msg_time, msg_partition, msg_offset) AS opens
    FROM storable
), numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (
               PARTITION BY transaction_id ORDER BY msg_time, msg_partition, msg_offset) AS number
    FROM marked
)
SELECT transaction_id, number::INTEGER AS version, min(msg_time) AS valid_from,
       lead(min(msg_time)) OVER (PARTITION BY transaction_id ORDER BY number) AS valid_to,
       count(*) AS deliveries, product_category, total_amount
FROM numbered
GROUP BY transaction_id, number, product_category, total_amount
