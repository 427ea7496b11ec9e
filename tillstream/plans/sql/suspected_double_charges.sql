SELECT transaction_id, previous_id, customer_id, total_amount, gap // 1000 AS gap_millis
FROM (SELECT *, lag(transaction_id) OVER alike AS previous_id,
             epoch_us(transaction_date) - lag(epoch_us(transaction_date)) OVER alike AS gap
      FROM dated_history
      WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
        AND total_amount > 0 AND isfinite(total_amount)
      WINDOW alike AS (PARTITION BY customer_id, product_id, currency, total_amount
                       ORDER BY transaction_date, transaction_id))
WHERE gap <= 60000000
