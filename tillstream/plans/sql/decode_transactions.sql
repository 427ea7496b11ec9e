SELECT msg_partition, msg_offset, transaction_id, product_id, product_name, product_category,
       product_price, product_quantity, product_brand, total_amount, currency, customer_id,
       transaction_date, payment_method
FROM decoded
