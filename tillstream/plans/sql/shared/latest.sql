-- The last storable message of each id.
SELECT transaction_id, product_id, product_name, product_category, product_price, product_quantity,
       product_brand, total_amount, currency, customer_id, transaction_date, payment_method
FROM storable
QUALIFY row_number() OVER (PARTITION BY transaction_id
                           ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC) = 1
