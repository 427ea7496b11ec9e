WITH marked AS (
    SELECT customer_id, transaction_date, transaction_id,
           epoch_ms(transaction_date) - lag(epoch_ms(transaction_date))
               OVER (PARTITION BY customer_id ORDER BY transaction_date) > 1800000 AS opens
    FROM decoded
    WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL AND day IS NOT NULL
), numbered AS (
    SELECT *, sum(if(opens, 1, 0)) OVER (PARTITION BY customer_id ORDER BY transaction_date) AS visit
    FROM marked
)
SELECT customer_id, min(transaction_date) AS session_start, max(transaction_date) AS session_end,
       count(DISTINCT transaction_id) AS transactions
FROM numbered
GROUP BY customer_id, visit
