SELECT transaction_id, product_id, product_name, product_category, product_price, product_quantity,
       product_brand, total_amount, currency, customer_id, transaction_date, payment_method,
       msg_time AS valid_from
FROM (SELECT * FROM storable WHERE msg_time < TIMESTAMPTZ '2025-01-01 00:00:00Z'
      UNION ALL BY NAME
      SELECT * FROM txn_history)
QUALIFY row_number() OVER (PARTITION BY transaction_id
                           ORDER BY msg_time DESC NULLS LAST, msg_partition DESC, msg_offset DESC) = 1
