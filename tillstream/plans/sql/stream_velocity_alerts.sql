SELECT customer_id, to_timestamp(floor(epoch_ms(transaction_date) / 600000) * 600) AS window_start,
       count(DISTINCT transaction_id) AS transactions,
       min(transaction_date) AS first_purchase, max(transaction_date) AS last_purchase
FROM decoded
WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL AND day IS NOT NULL
GROUP BY ALL
HAVING transactions >= 5
