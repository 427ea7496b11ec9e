WITH usual AS (
    SELECT product_id, product_category AS usual_category
    FROM txn_history
    WHERE product_category IS NOT NULL
    GROUP BY product_id, product_category
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, product_category) = 1
), filled AS (
    SELECT msg_partition, msg_offset,
           coalesce(transaction_id, try(decode(msg_key))) AS transaction_id,
           coalesce(transaction_date, date_trunc('millisecond', msg_time)) AS transaction_date,
           coalesce(product_category, usual_category) AS product_category
    FROM decoded LEFT JOIN usual USING (product_id)
    WHERE transaction_id IS NULL OR transaction_date IS NULL OR product_category IS NULL
)
SELECT *, transaction_id IS NOT NULL AND product_category IS NOT NULL AS repaired FROM filled
