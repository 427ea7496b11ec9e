SELECT customer_id, product_id, lag(product_id) OVER earlier AS came_from
FROM dated_history
WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
WINDOW earlier AS (PARTITION BY customer_id ORDER BY transaction_date, transaction_id)
QUALIFY came_from <> product_id
    AND epoch_us(transaction_date) - lag(epoch_us(transaction_date)) OVER earlier <= 1800000000
