WITH sides AS (
    SELECT transaction_id, day, product_category, coalesce(total_amount, 0) AS amount, true AS earlier
    FROM dated_history
    UNION ALL
    SELECT transaction_id, day, product_category, coalesce(total_amount, 0), false FROM merged
), judged AS (
    SELECT *, count(*) OVER (PARTITION BY transaction_id, day, product_category, amount) = 1 AS differs
    FROM sides
)
SELECT day AS transaction_date, product_category AS category,
       count(DISTINCT transaction_id) FILTER (differs) AS moved,
       sum(amount) FILTER (earlier) AS old_total, sum(amount) FILTER (NOT earlier) AS new_total
FROM judged
WHERE day IS NOT NULL AND product_category IS NOT NULL
GROUP BY day, product_category
HAVING moved > 0
